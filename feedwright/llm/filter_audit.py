"""How the filters of a corpus overlap: what each removes, in every order they could run."""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.plans.common import table


def text_failures(text: Column) -> dict[str, Column]:
    """Failure conditions that a text decides by itself.

    A: under 100 words; B: under 80 % of the words are different; C: over 10 % of the
    characters are capitals A-Z; D: holds one of ``#$%&*|``.  Words are separated by
    ASCII white space.
    """
    words = F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", " " * 5), " ", -1), "")
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals > 10 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def later_copies(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` (``id``, ``hash``, ``text``) whose text a row with a smaller id has too.

    The table is semi-joined with itself.  Only the smallest id of each text matters on
    the other side, so a text with very many copies is one row there.  A null id is
    neither smaller nor larger than any other.
    """
    first = docs.groupBy(F.col("hash").alias("h"), F.col("text").alias("t")).agg(F.min("id").alias("first"))
    return docs.join(first, (F.col("hash") == F.col("h")) & (F.col("text") == F.col("t")) & (F.col("first") < F.col("id")),
                     "left_semi")


def failure_combinations(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
                         part: str = "lang") -> DataFrame:
    """Number of documents for each ``part`` and combination of failures (``bits``: A 1, B 2, C 4, D 8, E 16).

    ``good`` and ``toxic`` count those that ``labels`` (``doc_id``, ``quality``, ``toxic``)
    marks so.  A null text is empty, a null part is the empty string, and each row counts,
    repeated ones too.  E fails every copy of a text but those with its smallest id.
    """
    whole = docs.select(F.col(id_column).alias("id"), F.coalesce(part, F.lit("")).alias("part"),
                        F.coalesce(text, F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    own = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(F.col("text")).values())]
    row = ["id", "part", "hash"]
    failures = whole.select(*row, sum(own, F.lit(0)).alias("bits"), F.lit(1).alias("rows")).unionByName(
        later_copies(whole).select(*row, F.lit(1 << len(own)).alias("bits"), F.lit(0).alias("rows")))
    combined = failures.groupBy(*row).agg(F.bit_or("bits").alias("bits"), F.sum("rows").alias("rows"))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("is_good"), F.max((F.col("toxic") == 1).cast("int")).alias("is_toxic"))
    return combined.join(marks, "id", "left").groupBy("part", "bits").agg(
        F.sum("rows").alias("rows"), F.coalesce(F.sum(F.col("rows") * F.col("is_good")), F.lit(0)).alias("good"),
        F.coalesce(F.sum(F.col("rows") * F.col("is_toxic")), F.lit(0)).alias("toxic"))


def filter_orders(combinations: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """What every filter removes at each step of every order in which ``filters`` could run.

    ``combinations`` are the counts of :func:`failure_combinations`, the i-th filter's bit
    being 2^i.  Returns a row for each part, order and step with the documents kept after
    the step, removed by it, failing it but removed before (``redundant``), failing it
    alone, and the good and toxic ones it removes.  ``shapley`` is what its filter
    removes over all orders together, a fair share of the common work.
    """
    orders = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    steps = combinations.withColumn("filter_order", F.explode(orders)).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    failed_at = [F.when(F.col("bits").bitwiseAND(1 << i) > 0, F.instr("filter_order", letter)) for i, letter in enumerate(filters)]
    first = F.coalesce(F.least(*failed_at), F.lit(len(filters) + 1))  # least() passes over nulls
    fails = reduce(Column.__or__, [F.coalesce(at == F.col("step"), F.lit(False)) for at in failed_at])
    removed = first == F.col("step")
    count = lambda which, of="rows": F.sum(F.when(which, F.col(of)).otherwise(0))
    share = F.col("rows") * len(list(permutations(filters))) / F.bit_count("bits")  # each failed filter comes first equally often
    return steps.groupBy("part", "filter_order", "step").agg(
        count(first > F.col("step")).alias("kept"), count(removed).alias("removed"),
        count(fails & ~removed).alias("redundant"), count(fails & (F.bit_count("bits") == 1)).alias("unique_fails"),
        count(removed, "good").alias("good_lost"), count(removed, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, share).otherwise(0)).cast("long").alias("shapley"))


def filter_audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five filters over all documents, by language and order."""
    return filter_orders(failure_combinations(table(spark, folder, "documents"), table(spark, folder, "labels")))
