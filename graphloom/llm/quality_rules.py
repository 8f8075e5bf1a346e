"""Reject documents whose statistics are outliers among texts of their language and source.

Everything is a DataFrame expression.  After two plain rules (too short, too
repetitive) a minimum-covariance-determinant estimate is fitted per language
and source: the mean and covariance of the three quarters of documents that lie
closest to the centre, found by repeated concentration steps.  Documents far
from it by Mahalanobis distance go.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphloom.session import materialize

WINDOW = 8
MIN_GROUP = 200  # smaller groups use their language's estimate, or that of all documents
CORE = 0.75  # share of documents that an estimate rests on
STEPS = 3
FLOOR = 0.15  # spread added to each statistic, as many are constant in clean texts
CUTOFF = 60.0  # squared distance from which a document is rejected
WHITE = r"\t\n\u000B\u000C\r "

# Statistics of the estimate, on scales where ordinary texts spread evenly.
FEATURES = {
    "word_length": "ln(word_chars / n_words)",
    "symbols": "ln(1 + 100 * n_symbols / word_chars)",
    "dup_lines": "ln(1 + 10 * n_dup_lines / n_words)",
    "repeats": "3 * n_repeat_words / n_words",
    "stutters": "3 * n_stutters / n_words",
}


def word_statistics(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and n_stutters of the whole ``text`` (null: all 0).

    Words are separated by ASCII white space.  n_dup_lines counts lines with a word
    that equal an earlier line; n_repeat_words the words inside runs of eight words that occur twice or more, n_stutters the words equal to the one before.
    """
    rows = docs.withColumn("_text", F.coalesce("text", F.lit("")))
    rows = rows.withColumn("_trimmed", F.expr(f"trim(both '{WHITE}' from _text)"))
    rows = rows.withColumn("_words", F.expr(f"if(_trimmed = '', cast(array() as array<string>), "
                                            f"split(_trimmed, '[{WHITE}]+'))"))
    rows = rows.withColumn("_lines", F.expr(f"filter(split(_text, '\\n'), x -> trim(both '{WHITE}' from x) != '')"))
    rows = rows.select(
        *docs.columns, F.size("_words").cast("bigint").alias("n_words"),
        F.expr(f"cast(length(translate(_text, '{WHITE}', '')) as bigint)").alias("word_chars"),
        F.expr("cast(length(_text) - length(translate(_text, '#*$%&|<>', '')) as bigint)").alias("n_symbols"),
        F.expr("cast(size(_lines) - size(array_distinct(_lines)) as bigint)").alias("n_dup_lines"),
        F.expr("transform(_words, w -> xxhash64(w))").alias("_run"))
    rows = rows.withColumn("_same", F.expr("zip_with(_run, slice(_run, 2, greatest(size(_run) - 1, 0)), (a, b) -> a = b)"))
    rows = rows.withColumn("n_stutters", F.expr("cast(size(filter(_same, x -> x)) as bigint)")).drop("_same")
    # Hashes of runs of 2, 4 and 8 words; places without a whole run are cut off at the end.
    for step in (1, 2, 4):
        rows = rows.withColumn("_run", F.expr(
            f"zip_with(_run, slice(_run, {step + 1}, greatest(size(_run) - {step}, 0)), (a, b) -> xxhash64(a, b))"))
    rows = rows.withColumn("_run", F.expr(f"slice(_run, 1, greatest(int(n_words) - {WINDOW - 1}, 0))"))
    rows = rows.withColumn("_sorted", F.expr(
        "if(size(array_distinct(_run)) < size(_run), array_sort(transform(_run, (h, i) -> struct(h, i))), null)"))
    rows = rows.withColumn("_next", F.expr(
        "zip_with(_sorted, slice(_sorted, 2, size(_sorted) - 1), (a, b) -> struct(a.i as i, a.h <=> b.h as same))"))
    rows = rows.withColumn("_twice", F.expr(
        "zip_with(_next, concat(array(struct(-1 as i, false as same)), _next), "
        "(a, b) -> if(a.same or b.same, a.i, null))"))
    starts = "array_sort(filter(_twice, i -> i is not null))"
    repeated = F.expr(f"""coalesce(aggregate({starts}, struct(0L as n, {-WINDOW} as last),
        (s, i) -> struct(s.n + least({WINDOW}, i - s.last) as n, i as last), s -> s.n), 0L)""")
    return rows.select(*docs.columns, "n_words", "word_chars", "n_symbols", "n_dup_lines",
                       repeated.alias("n_repeat_words"), "n_stutters")


def distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance by forward substitution with the estimate's Cholesky factor."""
    solved: list[Column] = []
    for i, name in enumerate(names):
        rest = reduce(lambda x, j: x - F.col("f")[f"l{i}_{j}"] * solved[j], range(i), F.col(name) - F.col("f")[f"m{i}"])
        solved.append(rest / F.col("f")[f"l{i}_{i}"])
    return reduce(lambda x, y: x + y, [y * y for y in solved])


def cholesky(moments: DataFrame, size: int) -> DataFrame:
    """Lower factor of each group's covariance ``c{i}_{j}``, one column after another."""
    for i in range(size):
        for j in range(i + 1):
            rest = reduce(lambda x, k: x - F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}"), range(j), F.col(f"c{i}_{j}"))
            value = F.sqrt(F.greatest(rest, F.lit(FLOOR ** 2 / 4))) if i == j else rest / F.col(f"l{j}_{j}")
            moments = moments.withColumn(f"l{i}_{j}", value)
    return moments.select("lang", "source", F.struct(
        *[f"m{i}" for i in range(size)], *[f"l{i}_{j}" for i in range(size) for j in range(i + 1)]).alias("f"))


def same_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows with their group's values; null languages and sources are groups as well."""
    groups = groups.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    return rows.join(groups, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
                     ).drop("_lang", "_source")


def fit_centres(rows: DataFrame, names: list[str]) -> DataFrame:
    """Minimum-covariance-determinant estimate ``f`` of each (``lang``, ``source``) of ``rows``."""
    groups = rows.groupBy("lang", "source")
    middle = groups.agg(*[F.percentile_approx(name, 0.5).alias(f"m{i}") for i, name in enumerate(names)])
    for i in range(len(names)):
        for j in range(i + 1):
            middle = middle.withColumn(f"l{i}_{j}", F.lit(float(i == j)))
    estimate = middle.select("lang", "source", F.struct(*[c for c in middle.columns if c not in ("lang", "source")]
                                                        ).alias("f"))
    for _ in range(STEPS):
        estimate = materialize(estimate, "centres")
        near = same_group(rows, estimate).withColumn("d", distance(names)).drop("f")
        core = near.groupBy("lang", "source").agg(F.percentile_approx("d", CORE).alias("limit"))
        kept = same_group(near, core).where("d <= limit").groupBy("lang", "source")
        moments = kept.agg(
            *[F.avg(name).alias(f"m{i}") for i, name in enumerate(names)],
            *[(F.covar_pop(names[i], names[j]) + F.lit(FLOOR ** 2 * (i == j))).alias(f"c{i}_{j}")
              for i in range(len(names)) for j in range(i + 1)])
        estimate = cholesky(moments, len(names))
    return materialize(estimate, "centres")


def judge_documents(docs: DataFrame) -> DataFrame:
    """Statistics of every document with ``base_failed`` and ``kept``.

    ``docs`` has doc_id, text, lang and source.  A document of under 20 words, or with
    over 30 % of them in repeated runs, fails the plain rules and is not kept; null and empty texts are among them.
    Of the others, those far from the centre of their language and source are not kept.
    """
    counted = word_statistics(docs.select("doc_id", "lang", "source", "text")).drop("text")
    failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    stats = materialize(counted.withColumn("base_failed", failed), "quality-statistics")
    names = list(FEATURES)
    passed = stats.where("not base_failed").select("doc_id", "lang", "source", *[
        F.expr(x).alias(name) for name, x in FEATURES.items()])
    sizes = passed.groupBy("lang", "source").count()
    in_lang = F.sum("count").over(Window.partitionBy("lang"))  # one row per source
    level = sizes.withColumn("in_lang", in_lang).select("lang", "source", F.expr(
        f"if(in_lang < {MIN_GROUP}, '', 'l') || if(count < {MIN_GROUP}, '', 's')").alias("level"))
    grouped = same_group(passed, level).withColumns({
        "source": F.expr("if(level = 'ls', source, '')"), "lang": F.expr("if(level like 'l%', lang, '')")}).drop("level")
    grouped = materialize(grouped, "quality-features")
    # A fallback estimate rests on the documents that need it.
    far = same_group(grouped, fit_centres(grouped, names)).where(distance(names) > CUTOFF).select("doc_id").distinct()
    far = far.withColumn("far", F.lit(True))
    return stats.join(far, "doc_id", "left").withColumn("kept", F.expr("not base_failed and far is null")).drop(
        "far", "lang", "source")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and verdict of every document."""
    return judge_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))


def keep_ordinary(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass the plain rules and are no outliers."""
    return docs.join(judge_documents(docs).where("kept").select("doc_id").distinct(), "doc_id", "left_semi")
