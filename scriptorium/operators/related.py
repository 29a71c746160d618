"""Cases related by the people, places and organizations they name.

The score of two cases is the total weight of the entities both name. Rare
entities weigh most, so the search starts with them, and a common entity is
looked up only for cases whose best matches it could still change.

1. Every case meets the first ``HEAD`` holders of each of its entities. For a
   rare entity these are all. For a common one they settle all cases that share
   nothing else: the others of these score the same and come later by id.
2. A pair still unseen shares two common entities or more. Its score can't
   exceed the common weight from its first shared entity on. Only where that
   reaches the worst of a case's best matches, all holders are looked up.

Cases that name exactly the same entities are compared once, as one class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.operators.entities import ENTITY_LABELS
from scriptorium.session import written

HEAD = 16
# Scores are rounded to this many decimals; bounds leave room for that.
DECIMALS = 6
ROOM = 2 * 10**-DECIMALS


def _first_rows(rows: DataFrame, keys: list[str], order: list[Column], n: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", place).where(F.col("place") <= n).drop("place")


def _marked_entities(records: DataFrame) -> DataFrame:
    """``id, marks``: each case's entities as ``<cases naming it> <class> <word>``, rarest first."""
    named = [F.transform(F.array_distinct(field), lambda w, f=field: F.concat(F.lit(f"{f} "), w)) for field in ENTITY_LABELS]
    rows = records.select("id", F.explode(F.concat(*named)).alias("entity"))
    counts = rows.groupBy("entity").agg(F.lpad(F.count("*").cast("string"), 12, "0").alias("n"))
    marked = rows.join(counts, "entity").select("id", F.concat_ws(" ", "n", "entity").alias("mark"))
    return marked.groupBy("id").agg(F.sort_array(F.collect_list("mark")).alias("marks"))


def related_cases(records: DataFrame, top: int = 10, head: int = HEAD) -> DataFrame:
    """``id, rank, related_id, shared, score``: the ``top`` cases most related to each case.

    ``shared`` entities are named in both. Ties in score go to the smaller id.
    Cases that name no entity, or only ones that all cases name, have no rows.
    """
    if head < top + 2:
        raise ValueError("head must exceed top by two at least")
    total = F.lit(float(records.count()))

    def weight(mark: Column) -> Column:
        return F.log(total / F.substring(mark, 1, 12).cast("double"))

    cases = written(_marked_entities(records).withColumn("set", F.sha2(F.array_join("marks", "\n"), 256)), "related-sets")
    members = _first_rows(cases.select("set", "id"), ["set"], [F.col("id")], top + 1)
    members = members.groupBy("set").agg(F.sort_array(F.collect_list("id")).alias("members"))
    sets = cases.groupBy("set").agg(F.min("id").alias("c"), F.first("marks").alias("marks"))
    classes = written(sets.join(members, "set"), "related-classes")
    held = classes.select("c", F.explode("marks").alias("mark"))

    def best(pairs: DataFrame) -> DataFrame:
        """The classes with the highest scores among ``c, d`` for each class ``c``."""
        left, right = (classes.select(F.col("c").alias(name), F.col("marks").alias(f"of_{name}")) for name in ("c", "d"))
        both = pairs.distinct().join(left, "c").join(right, "d").select("c", "d", F.array_intersect("of_c", "of_d").alias("both"))
        score = F.round(F.aggregate("both", F.lit(0.0), lambda found, mark: found + weight(mark)), DECIMALS)
        scored = both.select("c", "d", F.size("both").cast("bigint").alias("shared"), score.alias("score")).where("score > 0")
        return _first_rows(scored, ["c"], [F.desc("score"), F.col("d")], top + 1)

    heads = _first_rows(held, ["mark"], [F.col("c")], head).withColumnRenamed("c", "d")
    twins = classes.where(F.size("members") > 1).select("c", F.col("c").alias("d"))
    met = held.join(heads, "mark").where("c != d").select("c", "d").unionByName(twins)
    found = written(best(met), "related-first")

    # What a class could still gain from each common entity and those after it.
    common = held.groupBy("mark").agg(F.count("*").alias("holders")).where(F.col("holders") > head).select("mark")
    after = Window.partitionBy("c").orderBy(F.desc("mark"))
    gains = held.join(common, "mark").select("c", "mark", F.sum(weight(F.col("mark"))).over(after).alias("gain"), F.row_number().over(after).alias("left"))
    gains = written(gains.where("left > 1").select("c", "mark", "gain"), "related-gains")
    worst = found.groupBy("c").agg(F.count("*").alias("n"), F.min("score").alias("worst")).where(F.col("n") > top)
    asked = gains.join(worst, "c").where(F.col("gain") >= F.col("worst") - ROOM).select("c", "mark", "worst")
    holders = gains.select(F.col("c").alias("d"), "mark", "gain")
    more = asked.join(holders, "mark").where((F.col("gain") >= F.col("worst") - ROOM) & (F.col("c") != F.col("d"))).select("c", "d")
    everything = found.unionByName(best(more)).dropDuplicates(["c", "d"])
    nearest = _first_rows(everything, ["c"], [F.desc("score"), F.col("d")], top + 1)

    listed = nearest.join(classes.select(F.col("c").alias("d"), "members"), "d").select("c", "shared", "score", F.explode("members").alias("related_id"))
    listed = _first_rows(listed, ["c"], [F.desc("score"), F.col("related_id")], top + 1)
    order = F.struct((-F.col("score")).alias("below"), "related_id", "shared", "score")
    lists = listed.groupBy("c").agg(F.sort_array(F.collect_list(order)).alias("best")).join(classes.select("c", "set"), "c")
    own = cases.select("id", "set").join(lists, "set")
    others = F.slice(F.filter("best", lambda r: r["related_id"] != F.col("id")), 1, top)
    ranked = own.select("id", F.posexplode(others).alias("pos", "r"))
    return ranked.select("id", (F.col("pos") + 1).cast("int").alias("rank"), "r.related_id", "r.shared", "r.score")
