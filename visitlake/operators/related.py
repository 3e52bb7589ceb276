"""Pages that the same people visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlake.llm.storage import stored

#: Pages of one user that a task pairs with all later pages of that user.
PORTION = 1000

#: Pairs of pages that a task counts before it passes on their sums, which bounds its memory.
TASK_PAIRS = 10_000_000


def _shared_users(users: DataFrame, portion: int) -> DataFrame:
    """(one, other, shared_users) for pages with a common user; ``users`` has for each user the sorted ``numbers`` of their pages.

    A user of very many pages is spread over several tasks. Pairs are counted
    where they arise before they are shuffled.
    """
    size = F.size("numbers").cast("bigint")
    pairs = users.agg(F.sum(size * (size - 1) / 2)).first()[0] or 0
    starts = F.sequence(F.lit(1), F.size("numbers"), F.lit(portion))
    portions = users.select("numbers", F.explode(starts).alias("start")).repartition(1 + int(pairs / TASK_PAIRS))
    ones = portions.select("numbers", "start", F.posexplode(F.slice("numbers", F.col("start"), portion)).alias("place", "one"))
    later = F.slice("numbers", F.col("start") + F.col("place") + 1, F.size("numbers"))
    return ones.select("one", F.explode(later).alias("other")).groupBy("one", "other").agg(F.count("*").alias("shared_users"))


def related_pages(visits: DataFrame, most: int = 10, portion: int = PORTION) -> DataFrame:
    """(page, rank, related_page, shared_users, similarity): for each page up to ``most`` others with the most similar visitors.

    ``similarity`` is the share of users of either page who visited both. Ties go
    to the page with more common users, then to the first in byte order. However
    often a user visits a page counts once. Visits without a page or user are left out.

    Pages are numbered in byte order, so that pairs are counted and ranked by
    numbers; only the pages in the result get their texts back.
    """
    seen = visits.where("page IS NOT NULL AND user_id IS NOT NULL").select("page", "user_id")
    texts = seen.select("page").distinct().orderBy("page").select("page", F.monotonically_increasing_id().alias("number"))
    texts = stored(texts, "page-numbers")
    visitors = seen.join(texts, "page").select("user_id", "number").distinct()
    users = stored(visitors.groupBy("user_id").agg(F.sort_array(F.collect_list("number")).alias("numbers")).select("numbers"), "pages-of-users")

    sizes = users.select(F.explode("numbers").alias("number")).groupBy("number").agg(F.count("*").alias("users"))
    pairs = _shared_users(users, portion)
    for page in ("one", "other"):
        pairs = pairs.join(sizes.select(F.col("number").alias(page), F.col("users").alias(f"{page}_users")), page)
    similarity = F.col("shared_users") / (F.col("one_users") + F.col("other_users") - F.col("shared_users"))
    both = F.array(F.struct(F.col("one").alias("number"), F.col("other").alias("related")), F.struct(F.col("other").alias("number"), F.col("one").alias("related")))
    rows = pairs.select(F.inline(both), "shared_users", similarity.alias("similarity"))
    best = Window.partitionBy("number").orderBy(F.desc("similarity"), F.desc("shared_users"), "related")
    rows = rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    rows = rows.join(texts, "number").join(texts.select(F.col("page").alias("related_page"), F.col("number").alias("related")), "related")
    return rows.select("page", "rank", "related_page", "shared_users", "similarity")
