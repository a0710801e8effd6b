"""Readers for the file formats the raw inputs arrive in.

Every reader takes a root folder (local or any Hadoop file-system URI),
reads all matching files below it in one Spark scan, and reports file paths
relative to that root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens.operators.listings import clean_listing_schema
from rentlens.operators.ordering import with_file_position
from rentlens.sources.records import BLOCK_BYTES, csv_file_records, geojson_file_features
from rentlens.sources.schemas import LISTING_SCHEMA, REPORT_CELLS_SCHEMA, SURVEY_CELLS_SCHEMA

# A null marker that never occurs in the data, so that an empty quoted cell
# reads as empty text while an empty unquoted cell reads as NULL.
_NO_NULL_TEXT = "\u0000"

# Files above this size are shared by several tasks, also where records span lines.
LARGE_FILE = 256 << 20


def relative_path(path: Column, root: str) -> Column:
    """The part of a scanned file's URI after ``root`` (scheme and slashes ignored)."""
    tail = root.split(":", 1)[1] if ":" in root.split("/", 1)[0] else root
    tail = tail.rstrip("/")
    while tail.startswith("//"):
        tail = tail[1:]
    return F.substring_index(path, tail + "/", -1)


def _files(spark: SparkSession, glob: str):
    return spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", glob)


def _has_large_file(spark: SparkSession, root: str, glob: str, bytes_: int) -> bool:
    """Whether a file is so large that several tasks should share it; reads only file sizes."""
    largest = _files(spark, glob).format("binaryFile").load(root).agg(F.max("length")).first()[0]
    return (largest or 0) > bytes_


def read_positional_csv(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Report CSV files read line by line as ``source_file, line_no, c0..c10``.

    Records never span lines, so files split freely across tasks; each
    line's position is recovered from its split's offset and its order in
    the split.  Blank lines count in the positions and are left out.  Two double
    quotes in a quoted cell stand for one.  Empty cells are NULL.
    """
    positioned = with_file_position(_files(spark, glob).text(root), "_path", "line_no")
    ddl = ", ".join(f"{c} string" for c in REPORT_CELLS_SCHEMA.names)
    cells = F.from_csv(F.col("value"), ddl, {"escape": '"'})
    return positioned.where(F.trim("value") != "").select(
        relative_path(F.col("_path"), root).alias("source_file"), F.col("line_no").cast("int"), cells.alias("c")
    ).select("source_file", "line_no", "c.*")


_GEOJSON_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField(
            "features",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("type", T.StringType()),
                        T.StructField("properties", T.StringType()),
                        T.StructField("geometry", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)


def read_geojson_features(
    spark: SparkSession, root: str, glob: str = "*.geojson", large_file: int = LARGE_FILE, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Every feature of every GeoJSON FeatureCollection below ``root``.

    Columns: ``collection`` (relative path), ``feature_pos`` (from 0),
    ``name`` (``properties.name``), ``geometry_type`` and ``geometry``
    (the geometry object as JSON text).  Each file is read by one task, unless one
    has more than ``large_file`` bytes; then all are cut into blocks of features.
    """
    if _has_large_file(spark, root, glob, large_file):
        features = geojson_file_features(_files(spark, glob), root, block_bytes)
        parsed = F.from_json(F.col("record").cast("string"), "properties string, geometry string")
        features = features.select("path", F.col("record_no").alias("feature_pos"), parsed.alias("f"))
    else:
        files = _files(spark, glob).option("multiLine", True).schema(_GEOJSON_SCHEMA).json(root)
        features = files.select(F.col("_metadata.file_path").alias("path"), F.posexplode("features").alias("feature_pos", "f"))
    return features.select(
        relative_path(F.col("path"), root).alias("collection"),
        F.col("feature_pos").cast("int"),
        F.get_json_object("f.properties", "$.name").alias("name"),
        F.get_json_object("f.geometry", "$.type").alias("geometry_type"),
        F.col("f.geometry").alias("geometry"),
    )


def read_clean_listings_json(spark: SparkSession, path: str) -> DataFrame:
    """Clean listing rows from JSON Lines (plain or gzip); omitted fields are NULL.

    A line that does not parse is kept as a row whose ``_corrupt_record``
    holds its text and whose other columns are NULL.
    """
    schema = clean_listing_schema(LISTING_SCHEMA).add("_corrupt_record", T.StringType())
    return (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("dateFormat", "yyyy-MM-dd")
        .json(path)
    )


def read_wide_csv(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    glob: str = "*.csv",
    large_file: int = LARGE_FILE,
    block_bytes: int = BLOCK_BYTES,
    **options: str,
) -> DataFrame:
    """CSVs with a header whose quoted cells hold newlines and doubled quotes.

    Cells are matched with ``schema`` by position.  Blank lines are left out.  A
    record that does not fit the schema keeps what parses instead of failing.
    Each file is read by one task, unless one has more than ``large_file`` bytes;
    then all are cut into blocks of records.
    """
    options = {"escape": '"', "multiLine": "true", "mode": "PERMISSIVE", **options}
    if not _has_large_file(spark, root, glob, large_file):
        return _files(spark, glob).schema(schema).options(header=True, **options).csv(root)
    records = csv_file_records(_files(spark, glob), root, block_bytes).where("record_no > 0")
    text = F.rtrim(F.col("record").cast("string"), F.lit("\r\n"))
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return records.where(text != "").select(F.from_csv(text, ddl, options).alias("c")).select("c.*")


def read_listing_export(spark: SparkSession, root: str, glob: str = "*.csv", large_file: int = LARGE_FILE) -> DataFrame:
    """Raw listing export CSVs: header, quoted multi-line cells, doubled quotes.

    Read with the 75-column listing schema.  Empty quoted text stays empty
    text; an empty unquoted cell is NULL; outer spaces are kept.
    """
    kept = {"nullValue": _NO_NULL_TEXT, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    return read_wide_csv(spark, root, LISTING_SCHEMA, glob, large_file, dateFormat="yyyy-MM-dd", **kept)


# A record of a CSV file: line breaks inside quotes belong to it.
_RECORD = r'((?:[^"\n]++|"[^"]*+"|")*+)(?:\n|$)'


def csv_records(text: Column) -> Column:
    """The records of a CSV file's text, blank ones included."""
    # The pattern also matches the nothing that is left at the end.
    found = F.regexp_extract_all(text, F.lit(_RECORD), F.lit(1))
    return F.transform(F.slice(found, F.lit(1), F.size(found) - 1), lambda r: F.rtrim(r, F.lit("\r")))


def read_survey_exports(spark: SparkSession, root: str, encoding: str = "UTF-8", glob: str = "*.csv") -> DataFrame:
    """``(release, records)`` of every survey export, ``release`` being its relative path.

    An export is one printed table of a metro's areas, so a file fits one row.
    """
    files = _files(spark, glob).text(root, wholetext=True)
    text = F.decode(F.col("value").cast("binary"), encoding)
    return files.select(relative_path(F.col("_metadata.file_path"), root).alias("release"), csv_records(text).alias("records"))


def without_notes(exports: DataFrame, head: int = 2, tail: int = 9) -> DataFrame:
    """Exports without their ``head`` title records and ``tail`` note records.

    Blank records count.  The first record kept is the header.  An export of
    ``head + tail`` records or fewer is dropped.
    """
    kept = F.slice("records", F.lit(head + 1), F.greatest(F.size("records") - (head + tail), F.lit(0)))
    return exports.select("release", kept.alias("records")).where(F.size("records") > 0)


def survey_cells(exports: DataFrame, empty_text_is_null: bool = True) -> DataFrame:
    """``release, line_no`` and the text cells of every record after the header, counted from 1.

    Cells keep their spaces.  An empty cell is NULL; a quoted empty one is
    too, unless ``empty_text_is_null`` is off.
    """
    options = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    if not empty_text_is_null:
        options["nullValue"] = _NO_NULL_TEXT
    ddl = ", ".join(f"{c} string" for c in SURVEY_CELLS_SCHEMA.names)
    lines = exports.select("release", F.posexplode("records").alias("line_no", "_record")).where(F.col("line_no") > 0)
    return lines.select("release", "line_no", F.from_csv("_record", ddl, options).alias("c")).select("release", "line_no", "c.*")


#: More cells than any printed survey table has.
MAX_CELLS = 64


def named_cells(exports: DataFrame) -> DataFrame:
    """``release, line_no, area, measure, cell, flag`` of exports whose layouts differ, by their own headers.

    The first cell of a record names its area.  Every other cell with a name in the
    header is a measure, and an unnamed cell right of it is the measure's flag.
    """
    options = {"escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    names = [f"c{i}" for i in range(MAX_CELLS)]

    def cells(record: Column) -> Column:
        parsed = F.from_csv(record, ", ".join(f"{n} string" for n in names), options)
        return F.array(*[F.nullif(parsed.getField(n), F.lit("")) for n in names])

    lines = exports.select("release", cells(F.col("records")[0]).alias("header"), F.posexplode("records").alias("line_no", "record"))
    parsed = lines.where("line_no > 0").select("release", "line_no", "header", cells(F.col("record")).alias("cells"))
    named = F.expr(
        f"filter(transform(sequence(1, {MAX_CELLS - 2}), i -> named_struct('measure', header[i], 'cell', cells[i],"
        " 'flag', if(header[i + 1] IS NULL, cells[i + 1], NULL))), c -> c.measure IS NOT NULL)"
    )
    return parsed.select("release", "line_no", F.col("cells")[0].alias("area"), F.inline(named))


def read_multiline_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSVs with a header whose quoted cells hold newlines and doubled quotes.

    For files that fit one task; :func:`read_wide_csv` splits larger ones.  Types
    come from ``schema`` when given, else they are inferred (one extra pass).
    Malformed records are kept.  Files may be gzipped.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_string_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV with a header, every cell as text; a blank header at position N is ``_cN``."""
    return spark.read.option("header", True).csv(path)


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """A one-record-per-line CSV with a header and inferred types (a UTF-8 BOM is dropped)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON Lines, plain or gzip: missing keys are NULL, bad lines go to ``_corrupt_record``."""
    reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
    if schema is not None:
        if "_corrupt_record" not in schema.names:
            schema = T.StructType(schema.fields + [T.StructField("_corrupt_record", T.StringType())])
        reader = reader.schema(schema)
    return reader.option("dateFormat", "yyyy-MM-dd").json(path)


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Point CSVs with a header: the first cell is latitude (y), the second longitude (x)."""
    return spark.read.schema("latitude double, longitude double").option("header", True).csv(path)
