"""Rule-based document quality, with robust outlier detection per language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.llm.texts import row_key
from feedwright.plans.common import table
from feedwright.session import work_root

FEWEST_WORDS = 10
MOST_REPEATED = 20  # per cent of the words
MOST_REPEATED_LINES = 30  # per cent of the lines and five more, so that a few lines fail no short text

#: Rows that a group needs for estimates of its own.
GROUP_ROWS = 50

#: Share of a group's rows from which its centre and spread are estimated.
CORE = 0.5
STEPS = 5

#: Least standard deviation of a measure: differences below it say nothing.
FLOOR = 0.05

#: Median of the chi-squared distribution for three measures, and its 99.99 % quantile:
#: the squared distance from which a document is an outlier.
MEDIAN = 2.366
CUTOFF = 21.108

#: Parts that the rows of a group are dealt into for joins.
PARTS = 32

#: What outliers are told by.  Repetition has limits of its own: most texts have none, so any would stand out.
MEASURES = ("word_length", "symbols", "capitals")
_WHITE = " \t\n\x0b\f\r"


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts of each whole ``text`` that the rules need; all 0 for a null text.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_capitals``, ``n_lines``
    (lines with a word), ``n_dup_lines`` (of these, those equal to an earlier one)
    and ``n_repeat_words`` (words in any five-word window that occurs twice).
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    without = lambda characters: F.char_length(F.translate(whole, characters, ""))
    window = lambda i: F.xxhash64(*(F.get("__words", i + k) for k in range(5)))
    repeats = F.size(F.array_distinct("__windows")) < F.size("__windows")
    placed = F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    same = lambda e, k: (e["h"] == F.get("__placed", k)["h"])
    found = F.transform(F.filter("__placed", lambda e, k: F.coalesce(same(e, k - 1), F.lit(False)) | F.coalesce(same(e, k + 1), F.lit(False))),
                        lambda e: e["i"])
    steps = F.transform("__found", lambda at, k: F.least(F.lit(5), F.coalesce(F.get("__found", k + 1) - at, F.lit(5))))
    return (docs.withColumns({
        "__words": F.filter(F.split(whole, r"[\x20\x09-\x0D]+"), lambda w: w != ""),
        "__lines": F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        "word_chars": without(_WHITE).cast("long"),
        "n_symbols": (F.char_length(whole) - without("#*$%&|<>")).cast("long"),
        "n_capitals": (F.char_length(whole) - without("ABCDEFGHIJKLMNOPQRSTUVWXYZ")).cast("long")})
        .withColumns({
            "n_words": F.size("__words").cast("long"),
            "n_lines": F.size("__lines").cast("long"),
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
            "__windows": F.when(F.size("__words") >= 5, F.transform(F.sequence(F.lit(0), F.size("__words") - 5), window))})
        .withColumn("__placed", F.when(repeats, F.array_sort(placed)))
        .withColumn("__found", F.array_sort(found))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(steps, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"))
        .drop("__words", "__lines", "__windows", "__placed", "__found"))


def _share(part: str, whole: str, extra: int) -> Column:
    """A share on a scale where its spread doesn't depend on it; ``extra`` damps shares of few."""
    return F.asin(F.sqrt(F.least(F.lit(1.0), F.col(part) / (F.col(whole) + extra))))


def _measures() -> dict[str, Column]:
    return {"word_length": F.log((F.col("word_chars") + 20) / (F.col("n_words") + 4)),
            "symbols": _share("n_symbols", "word_chars", 50), "capitals": _share("n_capitals", "word_chars", 50)}


def _dealt(rows: DataFrame) -> DataFrame:
    """``rows`` with ``__part``, which deals every group out evenly; ``rows`` are checkpointed, so it stays the same."""
    return rows.withColumn("__part", F.pmod(F.monotonically_increasing_id(), F.lit(PARTS)).cast("int"))


def _with_values(rows: DataFrame, values: DataFrame, key: str = "group") -> DataFrame:
    """Dealt ``rows`` with the ``values`` of their ``key``, of which there is one row each.

    Every part of a group gets a copy of its values, so a large group is joined by many tasks.
    """
    copies = values.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return rows.join(copies, [key, "__part"])


def _grouped(rows: DataFrame) -> DataFrame:
    """``rows`` with ``group``: language and source, or what small ones are put together in; null if that is small too."""
    keys = {"fine": F.to_json(F.struct("lang", "source")), "coarse": F.to_json(F.struct("lang"))}
    rows = rows.withColumns(keys)
    cells = rows.groupBy("fine", "coarse").agg(F.count("*").alias("n"))
    small = F.when(F.col("n") < GROUP_ROWS, F.col("n"))
    cells = cells.withColumn("by_lang", F.sum(small).over(Window.partitionBy("coarse")))
    rest = F.when((F.col("n") < GROUP_ROWS) & (F.col("by_lang") < GROUP_ROWS), F.col("n"))
    cells = cells.withColumn("rest", F.sum(rest).over(Window.partitionBy(F.lit(0))))
    group = (F.when(F.col("n") >= GROUP_ROWS, F.col("fine")).when(F.col("by_lang") >= GROUP_ROWS, F.col("coarse"))
             .when(F.col("rest") >= GROUP_ROWS, F.lit("rest")))
    return _with_values(_dealt(rows), cells.select("fine", group.alias("group")), "fine").drop("fine", "coarse", "__part")


def _estimates(rows: DataFrame) -> DataFrame:
    """Per group the mean of its measures and a matrix that turns them into independent units.

    The matrix ``w`` is the inverse of the Cholesky factor of the covariance.
    """
    p = range(len(MEASURES))
    covariance = {f"c{i}{j}": F.covar_pop(MEASURES[i], MEASURES[j]) + (FLOOR ** 2 if i == j else 0.0) for i in p for j in p if j <= i}
    out = rows.groupBy("group").agg(*(F.avg(MEASURES[i]).alias(f"m{i}") for i in p), *(c.alias(k) for k, c in covariance.items()))
    total = lambda terms: sum(terms, F.lit(0.0))
    for j in p:
        out = out.withColumn(f"l{j}{j}", F.sqrt(F.col(f"c{j}{j}") - total(F.col(f"l{j}{k}") ** 2 for k in range(j))))
        out = out.withColumns({f"l{i}{j}": (F.col(f"c{i}{j}") - total(F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)))
                               / F.col(f"l{j}{j}") for i in p if i > j})
    for i in p:
        out = out.withColumns({f"w{i}{j}": (1.0 if i == j else -total(F.col(f"l{i}{k}") * F.col(f"w{k}{j}") for k in range(j, i)))
                               / F.col(f"l{i}{i}") for j in range(i + 1)})
    return out.select("group", *(f"m{i}" for i in p), *(f"w{i}{j}" for i in p for j in range(i + 1)))


def _distance() -> Column:
    """Squared Mahalanobis distance of a row joined to its group's estimates."""
    p = range(len(MEASURES))
    return sum((sum(F.col(f"w{i}{j}") * (F.col(MEASURES[j]) - F.col(f"m{j}")) for j in range(i + 1)) ** 2 for i in p), F.lit(0.0))


def _with_core(rows: DataFrame) -> DataFrame:
    """``rows`` (with ``distance``) whose distance is among the ``CORE`` smallest of their group.

    Distances are compared by their rounded logarithms, so a group's quantile
    needs a few thousand counts at most and is the same on every run.
    """
    near = F.round(F.log1p(F.least("distance", F.lit(1e9))), 3)
    limits = rows.groupBy("group").agg(F.percentile(near, F.lit(CORE)).alias("limit"))
    return _with_values(rows, limits).where(near <= F.col("limit"))


def outlier_distances(rows: DataFrame) -> DataFrame:
    """``rows`` (``group``, ``word_chars`` and the measures) with ``distance`` from the bulk of their group.

    Minimum covariance determinant: starting with the rows nearest to the median,
    each step estimates centre and covariance from the nearest half and measures
    anew, which never makes the determinant larger.  Distances are scaled to those
    of a normal distribution, and those of short texts lessened: a share of ``n``
    characters varies by chance with a variance of 1 / 4n on the scale used here.
    """
    rows = _dealt(rows)
    medians = rows.groupBy("group").agg(*(F.percentile(F.round(m, 3), F.lit(0.5)).alias(f"mid_{m}") for m in MEASURES))
    start = sum(((F.col(m) - F.col(f"mid_{m}")) ** 2 for m in MEASURES), F.lit(0.0))
    measured = _with_values(rows, medians).withColumn("distance", start).select(*rows.columns, "distance")
    for _ in range(STEPS):
        estimates = _estimates(_with_core(measured)).checkpoint()
        measured = _with_values(rows, estimates).withColumn("distance", _distance()).select(*rows.columns, "distance")
    near = F.round(F.log1p(F.least("distance", F.lit(1e9))), 3)
    scale = measured.groupBy("group").agg(F.greatest(F.lit(1.0), F.expm1(F.percentile(near, F.lit(0.5))) / MEDIAN).alias("scale"))
    by_chance = 1 + 1 / (4 * FLOOR ** 2 * F.greatest("word_chars", F.lit(1)))
    return _with_values(measured, scale).withColumn("distance", F.col("distance") / F.col("scale") / by_chance).drop("scale", "__part")


def judged(docs: DataFrame, id_column: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Counts and verdict for every document.

    Returns ``k1`` and ``k2`` (hashes of id and text), ``id``, the counts,
    ``base_failed`` (too few words, or too many of them repeated), ``distance``,
    ``kept`` and ``varied``.  A document is kept if it passes the base rules and is no
    outlier among those of its language and source; it is varied if it doesn't repeat
    too many of its lines.  Languages and sources may be null; where there are too few
    documents to compare with, ``distance`` is null and the base rules decide.
    """
    work_root(docs.sparkSession)
    named = docs.select(*row_key(id_column, text), F.col(id_column).alias("id"), F.col(text).alias("text"),
                        F.col(lang).alias("lang"), F.col(source).alias("source"))
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    counted = with_counts(named).drop("text").withColumns({**_measures(), "base_failed": failed}).checkpoint()
    rows = _grouped(counted).checkpoint()
    far = outlier_distances(rows.where("group is not null"))
    together = far.unionByName(rows.where("group is null"), allowMissingColumns=True)
    inlier = F.coalesce(F.col("distance") <= CUTOFF, F.lit(True))
    varied = 100 * F.col("n_dup_lines") <= MOST_REPEATED_LINES * (F.col("n_lines") + 5)
    return together.withColumns({"kept": ~F.col("base_failed") & inlier, "varied": varied}).drop("group", *MEASURES)


def passing_documents(docs: DataFrame, id_column: str = "doc_id", text: str = "text", lang: str = "lang",
                      source: str = "source") -> DataFrame:
    """The rows of ``docs`` that :func:`judged` keeps and finds varied."""
    kept = judged(docs, id_column, text, lang, source).where("kept and varied").select("k1", "k2").distinct()
    named = docs.select(F.struct("*").alias("row"), *row_key(id_column, text))
    return named.join(kept, ["k1", "k2"], "left_semi").select("row.*")


def quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judged(table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
