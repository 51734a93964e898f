"""Readers and writers of the ``::``-delimited catalog and ratings text files.

The files have no header. The catalog is Latin-1 text whose titles may start
with a double quote, so quoting is switched off: a quote is an ordinary
character and can never swallow the next delimiter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglens import schemas

DEFAULT_SEPARATOR = "::"
CATALOG_ENCODING = "ISO-8859-1"


def _reader(spark: SparkSession, schema, sep: str, encoding: str):
    return (spark.read.schema(schema)
            .option("sep", sep)
            .option("header", "false")
            .option("encoding", encoding)
            .option("quote", "")
            .option("escape", "")
            .option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false"))


def read_movies(spark: SparkSession, path: str, sep: str = DEFAULT_SEPARATOR,
                encoding: str = CATALOG_ENCODING) -> DataFrame:
    """Read a headerless ``movieId::title::genres`` catalog file."""
    return _reader(spark, schemas.MOVIES, sep, encoding).csv(path)


def read_ratings(spark: SparkSession, path: str, sep: str = DEFAULT_SEPARATOR,
                 encoding: str = "UTF-8") -> DataFrame:
    """Read a headerless ``userId::movieId::rating::timestamp`` ratings file."""
    return _reader(spark, schemas.RATINGS, sep, encoding).csv(path)


def load_text_files(spark: SparkSession, movies_path: str, ratings_path: str,
                    out_dir: str) -> DataFrame:
    """Store both text files as the typed tables ``movies`` and ``ratings`` below ``out_dir``.

    Tables of an earlier load are replaced. Returns the stored lines of both,
    one row each: ``file`` names the table, and columns of the other are NULL.
    """
    read_movies(spark, movies_path).write.mode("overwrite").parquet(f"{out_dir}/movies")
    read_ratings(spark, ratings_path, encoding=CATALOG_ENCODING).write.mode("overwrite").parquet(f"{out_dir}/ratings")
    movies, ratings = (spark.read.parquet(f"{out_dir}/{name}").withColumn("file", F.lit(name))
                       for name in ("movies", "ratings"))
    return ratings.unionByName(movies, allowMissingColumns=True).select(
        "file", "userId", "movieId", "rating", "timestamp", "title", "genres")


def _write_delimited(df: DataFrame, path: str, sep: str, encoding: str) -> None:
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit(""))
                              for c in df.columns])
    # One pre-joined column written by the CSV writer, which honours the
    # encoding; its own separator and quoting never fire on a single column
    # of text without control characters.
    (df.select(line.alias("value")).write.mode("overwrite")
       .option("encoding", encoding).option("lineSep", "\n")
       .option("sep", "\u0001").option("quote", "\u0000")
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .option("escapeQuotes", "false").option("quoteAll", "false")
       .csv(path))


def write_movies(movies: DataFrame, path: str, sep: str = DEFAULT_SEPARATOR,
                 encoding: str = CATALOG_ENCODING) -> None:
    """Write catalog lines in the ``::`` text format (NULL genres as empty)."""
    _write_delimited(movies.select("movieId", "title", "genres"), path, sep, encoding)


def write_ratings(ratings: DataFrame, path: str, sep: str = DEFAULT_SEPARATOR) -> None:
    """Write ratings in the ``::`` text format."""
    _write_delimited(ratings.select("userId", "movieId", "rating", "timestamp"),
                     path, sep, "UTF-8")
