"""File sources: text lines, JSON lines and CSV, as streams or as tables.

Streams take files as they land, oldest modification time first, and record
finished files in the checkpoint, so a restart does not read them again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riverbank.functions.messages import with_parsed_json
from riverbank.schemas import INVOICE, QUOTE_CSV


#: Spark skips files older than this, measured from the newest file read. Its own default of a week would lose
#: restored or copied files that keep an old modification time.
MAX_FILE_AGE = "36500d"


def limited(reader, max_files_per_trigger=None, max_file_age: str = MAX_FILE_AGE):
    """A file stream reader that takes files of any age up to ``max_file_age``, so many at a time."""
    reader = reader.option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader


def read_text_lines(spark: SparkSession, folder: str, max_files_per_trigger: int = None) -> DataFrame:
    """Stream text files under ``folder`` (sub-folders included) as one row per line, column ``value``.

    A line ends at a newline, a carriage return or both; everything else in
    the line, empty lines included, is kept as it is.
    """
    return limited(spark.readStream.option("recursiveFileLookup", True), max_files_per_trigger).text(folder)


def landed_lines(spark: SparkSession, folder: str, max_files_per_trigger: int = None, glob: str = None, max_file_age: str = MAX_FILE_AGE) -> DataFrame:
    """Stream the lines of landed text files that are not blank, with Spark's ``_metadata`` of their file."""
    reader = limited(spark.readStream.option("recursiveFileLookup", True), max_files_per_trigger, max_file_age)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(folder).where(~F.col("value").rlike(r"^\s*$"))


def read_json_files(
    spark: SparkSession,
    folder: str,
    schema: StructType = INVOICE,
    max_files_per_trigger: int = None,
    infer_schema: bool = False,
    glob: str = None,
    max_file_age: str = MAX_FILE_AGE,
) -> DataFrame:
    """Stream JSON-lines files with a declared schema, one row per record.

    Lines are read as text and parsed with :func:`riverbank.functions.parse_json`,
    so every line follows the same rules as a message payload. Empty and
    white-space-only lines are skipped; a malformed line gives a row of NULLs.
    With ``infer_schema`` the schema is inferred once from the files already
    there, with a bounded read, and then fixed for the life of the stream.
    """
    if infer_schema:
        batch = spark.read
        if glob:
            batch = batch.option("pathGlobFilter", glob)
        schema = batch.json(folder).schema
    lines = landed_lines(spark, folder, max_files_per_trigger, glob, max_file_age)
    return with_parsed_json(lines, "value", schema, "record").select("record.*")


def read_csv_files(
    spark: SparkSession,
    path: str,
    schema: StructType = QUOTE_CSV,
    max_files_per_trigger: int = None,
    infer_schema: bool = False,
    header: bool = True,
) -> DataFrame:
    """Stream CSV files matching ``path`` (a folder or a glob) with a header row."""
    if infer_schema:
        schema = read_csv_table(spark, path, infer_schema=True, header=header).schema
    reader = limited(spark.readStream.schema(schema).option("header", header), max_files_per_trigger)
    return reader.csv(path)


def read_csv_table(spark: SparkSession, path: str, infer_schema: bool = True, header: bool = True, schema: StructType = None) -> DataFrame:
    """Read CSV files as one bounded table, inferring column types unless given a schema."""
    reader = spark.read.option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer_schema)
    return reader.csv(path)
