"""Music catalogue jobs: loading the artist exports and popularity queries over tags.

The catalogue holds one row per artist (``mbid``); re-delivered rows are identical
copies, so every query first keeps one row per ``mbid`` (one shuffle on a short key,
carrying only the columns the query needs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from quarry.operators import tags as tag_ops
from quarry.operators.rows import distinct_by_key, top_k
from quarry.session import fresh_dir
from quarry.sources import delimited
from quarry.sources.wrapped import join_wrapped_lines
from quarry.tables import read_table

CATALOG_SCHEMA = StructType([
    StructField("mbid", StringType()),
    StructField("artist_mb", StringType()),
    StructField("artist_lastfm", StringType()),
    StructField("country_mb", StringType()),
    StructField("country_lastfm", StringType()),
    StructField("tags_mb", StringType()),
    StructField("tags_lastfm", StringType()),
    StructField("listeners_lastfm", LongType()),
    StructField("scrobbles_lastfm", LongType()),
    StructField("ambiguous_artist", BooleanType()),
])

LINE_KEYS = ["line_id", "file_name", "line_no"]
#: Lower-case hex digits in groups of 8, 4, 4, 4 and 12.
ARTIST_ID = "^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"


def _artists(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    cols = ["mbid"] + [c for c in cols if c != "mbid"]
    return distinct_by_key(read_table(spark, data_dir, "artists").select(*cols), ["mbid"])


# ---------------------------------------------------------------- loading the exports

def artist_catalog_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the raw export lines into the catalogue table, replacing its contents.

    Fields are split at every comma with no quote handling and typed by the declared
    schema; headers and blank lines give no row. The table at ``target`` (a fresh
    folder in the shared root by default) is overwritten, never appended to.
    """
    lines = read_table(spark, data_dir, "artist_feed")
    rows = delimited.load_lines(lines, CATALOG_SCHEMA)
    return delimited.overwrite_table(rows, target or fresh_dir(spark, "artist_catalog"))


def parse_artist_feed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Quote-aware parse of export lines into ``(catalogue rows, rejected lines)``."""
    return delimited.parse_lines(lines, CATALOG_SCHEMA, keep=LINE_KEYS, mode="quoted",
                                 allow_zero_fraction=True)


def artist_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalogue rows of the export lines that have exactly ten fields."""
    parsed, _ = parse_artist_feed(read_table(spark, data_dir, "artist_feed"))
    return parsed


def artist_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines that are neither header nor blank and do not have exactly ten fields."""
    _, rejects = parse_artist_feed(read_table(spark, data_dir, "artist_feed"))
    return rejects


def artist_feed_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why export lines were rejected: their field count, and whether they end inside an open quote.

    An open quote tells a record that a line break inside a name has split from one that
    was cut short between fields. Covers the plain exports and those with wrapped names.
    """
    width = len(CATALOG_SCHEMA.fields)
    feeds = [delimited.data_lines(read_table(spark, data_dir, name)).select(
        F.lit(name).alias("feed"), *LINE_KEYS, "line", F.size(delimited.raw_fields(F.col("_text"))).alias("field_count"),
        delimited.ends_in_quotes(F.col("_text")).alias("open_quote")) for name in ("artist_feed", "artist_feed_wrapped")]
    return feeds[0].unionAll(feeds[1]).where(F.col("field_count") != width)


def parse_wrapped_feed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse export lines whose quoted names may hold line breaks into ``(catalogue rows, rejected records)``.

    A line that starts with an artist id begins a record in any case: the one before it was
    cut short. Records without exactly ten fields and those that end inside quotes are rejected.
    """
    records = join_wrapped_lines(lines.where("line_no > 1"), "file_name", ["line_no", "line_id"],
                                 always_begins=lambda text: text.rlike(ARTIST_ID + ","))
    records = records.withColumn("fields", delimited.quoted_fields(F.col("record")))
    whole = (F.size("fields") == len(CATALOG_SCHEMA.fields)) & ~F.col("open_quote")
    parsed = records.where(whole).select(*LINE_KEYS, *delimited.typed_fields(F.col("fields"), CATALOG_SCHEMA, allow_zero_fraction=True))
    return parsed, records.where(~whole & ~delimited.is_blank(F.col("record"))).select(*LINE_KEYS, "record", "open_quote")


def artist_feed_wrapped_parse(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed catalogue rows of the exports with line breaks inside names; other records go to the new folder ``quarantine``."""
    parsed, rejects = parse_wrapped_feed(read_table(spark, data_dir, "artist_feed_wrapped"))
    rejects.write.parquet(quarantine or fresh_dir(spark, "artist-quarantine"))
    return parsed


def merge_exports(catalogue: DataFrame, exports: list[DataFrame]) -> DataFrame:
    """``catalogue`` with the records of ``exports`` in place of its own rows, each artist once.

    Later exports come before earlier ones, and in one export the highest line_id counts. One
    whole row is taken, and merging the same exports again changes nothing.
    """
    names = [f.name for f in CATALOG_SCHEMA.fields]
    rows = catalogue.select(F.lit(0).alias("source"), F.lit(0).cast("long").alias("line_id"), *names)
    for number, export in enumerate(exports, 1):
        rows = rows.unionAll(export.where("mbid is not null").select(F.lit(number), "line_id", *names))
    newest = F.max_by(F.struct(*names), F.struct("source", "line_id")).alias("row")
    return rows.groupBy(F.col("mbid").alias("id")).agg(newest).select("row.*")


def artist_catalog_refresh(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge all artist exports into the catalogue and write it as the newest snapshot of ``target``.

    Rejected records of both kinds of export go to a new quarantine folder in the shared root.
    """
    plain, bad_lines = parse_artist_feed(read_table(spark, data_dir, "artist_feed"))
    rejects = bad_lines.withColumnRenamed("line", "record")
    wrapped, bad_records = parse_wrapped_feed(read_table(spark, data_dir, "artist_feed_wrapped"))
    rejects.unionByName(bad_records.drop("open_quote")).write.parquet(fresh_dir(spark, "artist-quarantine"))
    merged = merge_exports(read_table(spark, data_dir, "artists"), [plain, wrapped])
    return delimited.overwrite_table(merged, target or fresh_dir(spark, "artist_catalog"))


def artist_feed_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type of each column of each export file as its values suggest, to see files that depart from the schema.

    The narrowest of bigint, double, boolean and string that fits all values; a column
    without values is a string.
    """
    names = [f.name for f in CATALOG_SCHEMA.fields]
    fields = delimited.data_lines(read_table(spark, data_dir, "artist_feed")).select(
        "file_name", delimited.quoted_fields(F.col("_text")).alias("fields")).where(F.size("fields") == len(names))
    values = fields.select("file_name", F.posexplode("fields").alias("position", "raw")).withColumn(
        "value", F.when(F.col("raw") != "", F.col("raw")))
    value = F.col("value")
    kinds = {"bigint": value.rlike(r"^[+-]?[0-9]+\z") & value.try_cast("bigint").isNotNull(),
             "double": value.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"),
             "boolean": F.lower(value).isin("true", "false")}
    found = values.groupBy("file_name", "position").agg(
        F.count("value").alias("filled"), *[F.bool_and(fits).alias(kind) for kind, fits in kinds.items()])
    kind = F.coalesce(*[F.when(F.col(k), F.lit(k)) for k in kinds], F.lit("string"))
    return found.select("file_name", (F.col("position") + 1).alias("position"),
                        F.element_at(F.array(*map(F.lit, names)), F.col("position") + 1).alias("column_name"),
                        kind.alias("inferred_type"), "filled")


# ---------------------------------------------------------------- popularity queries

def most_scrobbled_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every artist whose play count equals the catalogue's largest play count."""
    artists = _artists(spark, data_dir, ["artist_lastfm", "scrobbles_lastfm"])
    return tag_ops.rows_at_max(artists, "scrobbles_lastfm")


def top_lastfm_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent untrimmed lastfm tag and its number of occurrences."""
    artists = _artists(spark, data_dir, ["tags_lastfm"])
    return tag_ops.top_tags(artists, "tags_lastfm", k=1).select("tag", "tag_count")


def top_artists_in_top_tags(spark: SparkSession, data_dir: str, n_tags: int = 10, k: int = 10) -> DataFrame:
    """The ``k`` most-listened distinct artists carrying any of the ``n_tags`` top tags.

    One global list: the top tags (a bounded list) filter the catalogue, then the
    distinct ``(artist, listeners)`` pairs are ranked.
    """
    artists = _artists(spark, data_dir, ["artist_lastfm", "listeners_lastfm", "tags_lastfm"])
    chosen = tag_ops.top_tags(artists, "tags_lastfm", k=n_tags)
    carriers = tag_ops.items_with_any_tag(artists, "tags_lastfm", chosen)
    pairs = carriers.select("artist_lastfm", "listeners_lastfm").distinct()
    order = [F.col("listeners_lastfm").desc_nulls_last(), F.col("artist_lastfm").asc()]
    return top_k(pairs, order, k).select("rank", "artist_lastfm", "listeners_lastfm")


def most_common_country(artists: DataFrame, country: str = "country_lastfm") -> DataFrame:
    """One row: the most frequent non-NULL country, ties by name ascending."""
    counts = artists.where(F.col(country).isNotNull()).groupBy(country).agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [F.col("n").desc(), F.col(country).asc()], 1, rank_col=None).select(country)


def top_artists_for_tag_country(spark: SparkSession, data_dir: str, tag: str | None = None,
                                country: str | None = None, k: int = 10) -> DataFrame:
    """Top ``k`` distinct ``(artist, plays)`` carrying ``tag`` exactly and from ``country``.

    The tag defaults to the most frequent lastfm tag and the country to the most
    frequent lastfm country; both defaults stay lazy scalar subqueries.
    """
    artists = _artists(spark, data_dir, ["artist_lastfm", "country_lastfm", "tags_lastfm", "scrobbles_lastfm"])
    tag_col = F.lit(tag) if tag is not None else \
        tag_ops.top_tags(artists, "tags_lastfm", k=1).select("tag").scalar()
    country_col = F.lit(country) if country is not None else most_common_country(artists).scalar()
    matches = artists.where(F.array_contains(F.split(F.col("tags_lastfm"), ";", -1), tag_col)
                            & (F.col("country_lastfm") == country_col))
    pairs = matches.select("artist_lastfm", "scrobbles_lastfm").distinct()
    order = [F.col("scrobbles_lastfm").desc_nulls_last(), F.col("artist_lastfm").asc()]
    return top_k(pairs, order, k).select("rank", "artist_lastfm", "scrobbles_lastfm")


def top_tags_trimmed(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent lastfm tags after trimming spaces around each tag."""
    artists = _artists(spark, data_dir, ["tags_lastfm"])
    return tag_ops.top_tags(artists, "tags_lastfm", k=k, trim=True)


def top_mb_tags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent untrimmed tags of the second tag source."""
    artists = _artists(spark, data_dir, ["tags_mb"])
    return tag_ops.top_tags(artists, "tags_mb", k=k)


def artist_tag_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per position of each artist's lastfm tag list, empty pieces included."""
    artists = _artists(spark, data_dir, ["tags_lastfm"])
    return tag_ops.explode_tags(artists, "tags_lastfm", ["mbid"], drop_empty=False, with_position=True)


def artist_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct artists per lastfm country; NULL is its own group."""
    artists = _artists(spark, data_dir, ["country_lastfm"])
    return artists.groupBy("country_lastfm").agg(F.count(F.lit(1)).alias("artists"))


def artist_tag_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trimmed lastfm tag: distinct artists carrying it and their total listeners and plays."""
    artists = _artists(spark, data_dir, ["tags_lastfm", "listeners_lastfm", "scrobbles_lastfm"])
    pop = tag_ops.tag_popularity(artists, "tags_lastfm", "mbid", ["listeners_lastfm", "scrobbles_lastfm"])
    return pop.select("tag", F.col("items").alias("artists"),
                      F.col("total_listeners_lastfm").alias("total_listeners"),
                      F.col("total_scrobbles_lastfm").alias("total_scrobbles"))


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lastfm tags go together: the cosine similarity of the artist sets of every two tags that share an artist."""
    found = tag_ops.related_tags(_artists(spark, data_dir, ["tags_lastfm"]), "tags_lastfm")
    return found.withColumnsRenamed({f"items_{x}": f"artists_{x}" for x in ("a", "b", "both")})


def top_artists_per_tag(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For every trimmed lastfm tag, the ``k`` artists with the most listeners."""
    artists = _artists(spark, data_dir, ["artist_lastfm", "tags_lastfm", "listeners_lastfm"])
    top = tag_ops.top_items_per_tag(artists, "tags_lastfm", "mbid", ["artist_lastfm"], "listeners_lastfm", k)
    return top.select("tag", "rank", "mbid", "artist_lastfm", "listeners_lastfm")


# ---------------------------------------------------------------- result SQL (DuckDB), checked by the tests

_DISTINCT_ARTISTS = "(SELECT DISTINCT * FROM artists)"

MOST_SCROBBLED_ARTISTS_SQL = f"""
SELECT DISTINCT mbid, artist_lastfm, scrobbles_lastfm FROM {_DISTINCT_ARTISTS} a
WHERE scrobbles_lastfm = (SELECT max(scrobbles_lastfm) FROM artists)
"""

_LASTFM_TAGS = f"""(SELECT unnest(string_split(tags_lastfm, ';')) AS tag FROM {_DISTINCT_ARTISTS} a)"""

TOP_LASTFM_TAG_SQL = f"""
SELECT tag, count(*) AS tag_count FROM {_LASTFM_TAGS} t WHERE tag <> ''
GROUP BY tag ORDER BY tag_count DESC, tag ASC LIMIT 1
"""

TOP_ARTISTS_IN_TOP_TAGS_SQL = f"""
WITH top_tags AS (
  SELECT tag FROM {_LASTFM_TAGS} t WHERE tag <> ''
  GROUP BY tag ORDER BY count(*) DESC, tag ASC LIMIT 10),
cand AS (
  SELECT DISTINCT artist_lastfm, listeners_lastfm FROM {_DISTINCT_ARTISTS} a
  WHERE len(list_intersect(string_split(tags_lastfm, ';'), (SELECT list(tag) FROM top_tags))) > 0)
SELECT CAST(row_number() OVER (ORDER BY listeners_lastfm DESC NULLS LAST, artist_lastfm) AS INTEGER) AS rank,
       artist_lastfm, listeners_lastfm
FROM cand ORDER BY listeners_lastfm DESC NULLS LAST, artist_lastfm LIMIT 10
"""

TOP_ARTISTS_FOR_TAG_COUNTRY_SQL = f"""
WITH t AS (SELECT tag FROM {_LASTFM_TAGS} t WHERE tag <> ''
           GROUP BY tag ORDER BY count(*) DESC, tag ASC LIMIT 1),
c AS (SELECT country_lastfm FROM {_DISTINCT_ARTISTS} a WHERE country_lastfm IS NOT NULL
      GROUP BY country_lastfm ORDER BY count(*) DESC, country_lastfm ASC LIMIT 1),
m AS (SELECT DISTINCT artist_lastfm, scrobbles_lastfm FROM {_DISTINCT_ARTISTS} a
      WHERE list_contains(string_split(tags_lastfm, ';'), (SELECT tag FROM t))
        AND country_lastfm = (SELECT country_lastfm FROM c))
SELECT CAST(row_number() OVER (ORDER BY scrobbles_lastfm DESC NULLS LAST, artist_lastfm) AS INTEGER) AS rank,
       artist_lastfm, scrobbles_lastfm
FROM m ORDER BY scrobbles_lastfm DESC NULLS LAST, artist_lastfm LIMIT 10
"""

TOP_TAGS_TRIMMED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, tag) AS INTEGER) AS rank, tag, count(*) AS tag_count
FROM (SELECT trim(unnest(string_split(tags_lastfm, ';'))) AS tag FROM {_DISTINCT_ARTISTS} a) t
WHERE tag <> '' GROUP BY tag ORDER BY tag_count DESC, tag LIMIT 10
"""

TOP_MB_TAGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, tag) AS INTEGER) AS rank, tag, count(*) AS tag_count
FROM (SELECT unnest(string_split(tags_mb, ';')) AS tag FROM {_DISTINCT_ARTISTS} a) t
WHERE tag <> '' GROUP BY tag ORDER BY tag_count DESC, tag LIMIT 10
"""

ARTIST_TAG_EXPLODE_SQL = f"""
SELECT mbid, CAST(generate_subscripts(string_split(tags_lastfm, ';'), 1) - 1 AS INTEGER) AS position,
       unnest(string_split(tags_lastfm, ';')) AS tag
FROM {_DISTINCT_ARTISTS} a WHERE tags_lastfm IS NOT NULL
"""

ARTIST_COUNTRY_COUNTS_SQL = """
SELECT country_lastfm, count(DISTINCT mbid) AS artists FROM artists GROUP BY country_lastfm
"""

_TRIMMED_ARTIST_TAGS = f"""(SELECT DISTINCT mbid, trim(unnest(string_split(tags_lastfm, ';'))) AS tag,
       listeners_lastfm, scrobbles_lastfm FROM {_DISTINCT_ARTISTS} a)"""

ARTIST_TAG_POPULARITY_SQL = f"""
SELECT tag, count(DISTINCT mbid) AS artists,
       CAST(sum(coalesce(listeners_lastfm, 0)) AS BIGINT) AS total_listeners,
       CAST(sum(coalesce(scrobbles_lastfm, 0)) AS BIGINT) AS total_scrobbles
FROM {_TRIMMED_ARTIST_TAGS} t WHERE tag <> '' GROUP BY tag
"""

RELATED_TAGS_SQL = f"""
WITH t AS (SELECT DISTINCT mbid, tag FROM {_TRIMMED_ARTIST_TAGS} t WHERE tag <> ''),
n AS (SELECT tag, count(*) AS artists FROM t GROUP BY tag),
p AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS artists_both FROM t a JOIN t b ON a.mbid = b.mbid AND a.tag < b.tag GROUP BY ALL)
SELECT tag_a, tag_b, a.artists AS artists_a, b.artists AS artists_b, artists_both,
       artists_both / sqrt(a.artists::DOUBLE * b.artists) AS similarity
FROM p JOIN n a ON tag_a = a.tag JOIN n b ON tag_b = b.tag
"""

TOP_ARTISTS_PER_TAG_SQL = f"""
SELECT tag, rank, mbid, artist_lastfm, listeners_lastfm FROM (
  SELECT tag, mbid, artist_lastfm, listeners_lastfm,
         CAST(row_number() OVER (PARTITION BY tag ORDER BY listeners_lastfm DESC, mbid) AS INTEGER) AS rank
  FROM (SELECT DISTINCT mbid, artist_lastfm, trim(unnest(string_split(tags_lastfm, ';'))) AS tag,
               listeners_lastfm FROM {_DISTINCT_ARTISTS} a WHERE listeners_lastfm IS NOT NULL) t
  WHERE tag <> '') r
WHERE rank <= 3
"""
