"""Text formats for saved graph state, rankings and topic leaders.

State line:   ``[!round!]page<TAB>rank[<TAB>link, link, …]``
Ranking line: ``rank<TAB>page``, written in rank order
Leader line:  ``@round<TAB>page<TAB>rank``

Parsing is done with built-in expressions (``regexp_*``, ``split``, ``get``,
``try_cast``) so it runs in generated code.  Lines that do not parse are not
dropped silently: ``ok`` is false and jobs write them to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUND_PREFIX = r"^!(\d+)!"
TRAILING_BLANKS = r"[ \t\r]+$"
# A decimal number with an optional exponent, e.g. 1.0, 0.15, 4.2E-4.
NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
LINK_SEPARATOR = ", "


def parse_state_line(line: Column) -> Column:
    """Struct ``(page, rank, links, round, ok)`` of one state line.

    Trailing spaces, tabs and carriage returns are ignored; a ``!digits!``
    prefix sets the round (``!!!`` is a title); quotes are part of the name;
    the link field may be missing or empty.  When the line has no tab, an
    empty page or a non-numeric rank, ``ok`` is false and the rest is null.
    """
    clean = F.regexp_replace(line, TRAILING_BLANKS, "")
    prefix = F.regexp_extract(clean, ROUND_PREFIX, 1)
    body = F.regexp_replace(clean, ROUND_PREFIX, "")
    fields = F.split(body, "\t", -1)
    page = F.get(fields, 0)
    rank_text = F.get(fields, 1)
    rank = F.when(rank_text.rlike(NUMBER), rank_text.try_cast("double"))
    link_field = F.coalesce(F.get(fields, 2), F.lit(""))
    links = F.filter(
        F.transform(F.split(link_field, LINK_SEPARATOR, -1), lambda x: F.trim(x)),
        lambda x: x != F.lit(""),
    )
    ok = body.contains("\t") & (page != F.lit("")) & rank.isNotNull()
    round_ = F.when(prefix == "", F.lit(0)).otherwise(prefix.try_cast("int"))
    return F.struct(
        F.when(ok, page).alias("page"),
        F.when(ok, rank).alias("rank"),
        F.when(ok, links).alias("links"),
        F.when(ok, round_).alias("round"),
        F.coalesce(ok, F.lit(False)).alias("ok"),
    )


def parse_state_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``page, rank, links, round, ok`` columns parsed from ``line_col``."""
    parsed = parse_state_line(F.col(line_col))
    return df.withColumn("__parsed", parsed).select(
        *[c for c in df.columns], "__parsed.page", "__parsed.rank", "__parsed.links",
        "__parsed.round", "__parsed.ok",
    )


def read_link_state(spark: SparkSession, path: str) -> DataFrame:
    """Load saved state text files: ``line, page, rank, links, round, ok``."""
    return parse_state_lines(spark.read.text(path).withColumnRenamed("value", "line"))


def state_line(state: DataFrame, with_round: bool = False) -> Column:
    body = F.concat_ws(
        "\t", F.col("page"), F.col("rank").cast("string"),
        F.array_join(F.coalesce(F.col("links"), F.array()), LINK_SEPARATOR),
    )
    if with_round:
        return F.concat(F.lit("!"), F.col("round").cast("string"), F.lit("!"), body)
    return body


def write_link_state(state: DataFrame, path: str, with_round: bool = False) -> None:
    """Save ``(page, rank, links[, round])`` as state lines, from which ranking can resume."""
    state.select(state_line(state, with_round).alias("value")).write.mode("error").text(path)


def write_ranking(ranking: DataFrame, path: str, key: str = "page") -> None:
    """Save ``rank<TAB>page`` lines in ascending rank order (part files in name order)."""
    ordered = ranking.orderBy(F.col("rank").asc(), F.col(key).asc())
    ordered.select(
        F.concat_ws("\t", F.col("rank").cast("string"), F.col(key).cast("string")).alias("value")
    ).write.mode("error").text(path)


def write_topic_leaders(leaders: DataFrame, path: str, key: str = "page") -> None:
    """Save ``@round<TAB>page<TAB>rank`` lines, by round then key."""
    ordered = leaders.orderBy("round", key)
    ordered.select(
        F.concat_ws(
            "\t", F.concat(F.lit("@"), F.col("round").cast("string")),
            F.col(key).cast("string"), F.col("rank").cast("string"),
        ).alias("value")
    ).write.mode("error").text(path)


def write_quarantine(rows: DataFrame, path: str) -> None:
    """Set rows aside in a Parquet table for later inspection."""
    rows.write.mode("error").parquet(path)
