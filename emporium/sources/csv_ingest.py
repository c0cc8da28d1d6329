"""Load a folder of CSV extracts, one table per name, failing once for every problem.

A table ``orders`` is the file ``orders.csv`` or a folder ``orders.csv`` of such files,
each with a header line. Fields may hold line breaks inside quotes, so a task that starts
in the middle of a large file cannot tell where a record begins. It does not need to:
every task counts, for its own lines, those with an odd number of quotes. Each of them
opens or closes a field that goes over several lines. Added up over the blocks of a file,
the counts tell for every line whether it lies inside such a field, and which record it
belongs to. Only the lines of broken records are then brought together.

All values arrive as they were written, except that empty fields and the usual marks for
missing values become null. The files are read through Spark, from any store it can read,
and are never changed.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from emporium.session import new_work_dir
from emporium.sources.tables import MissingInputError

#: Field values that stand for a missing value.
NULL_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
               "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

CORRUPT = "corrupt"


def _csv_names(spark: SparkSession, directory: str) -> list[str]:
    """The names of all tables in the folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(directory)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(path) or not store.getFileStatus(path).isDirectory():
        raise MissingInputError(f"input folder does not exist: {directory}")
    names = sorted(status.getPath().getName() for status in store.listStatus(path))
    found = [name.removesuffix(".csv") for name in names if name.endswith(".csv")]
    if not found:
        raise MissingInputError(f"no CSV files in {directory}")
    return found


def read_lines(spark: SparkSession, directory: str, names: Iterable[str]) -> DataFrame:
    """The lines of all files, with the place of each; kept in a table, so that later steps see the same blocks.

    Columns: ``table``, ``file``, ``block``, ``place``, ``turns``, ``odd`` and ``line``.
    """
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", True)
             .text([f"{directory.rstrip('/')}/{name}.csv" for name in names])
             .select(F.regexp_extract("_metadata.file_path", r"([^/]+)\.csv(/[^/]*)?$", 1).alias("table"),
                     F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.col("value").alias("line")))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add each line's number in its block, and how many lines before it there have an odd number of quotes."""
        current, lines, turns = None, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            odd = pc.count_substring(batch.column("line"), '"').to_numpy() & 1
            block = batch.column("block").to_numpy()
            file = batch.column("file").dictionary_encode().indices.to_numpy()
            cuts = np.flatnonzero((np.diff(block) != 0) | (np.diff(file) != 0)) + 1
            places, before = [], []
            for start, stop in zip([0, *cuts], [*cuts, len(odd)], strict=True):
                key = batch.column("file")[start].as_py(), int(block[start])
                if key != current:
                    current, lines, turns = key, 0, 0
                places.append(lines + np.arange(stop - start))
                before.append(turns + np.cumsum(odd[start:stop]) - odd[start:stop])
                lines, turns = lines + int(stop - start), turns + int(odd[start:stop].sum())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(places)),
                                              pa.array(np.concatenate(before)), pa.array(odd.astype(bool))],
                                             names=[*batch.schema.names, "place", "turns", "odd"])

    path = new_work_dir(spark, "csv-lines")
    lines.mapInArrow(number, "table string, file string, block long, line string, place long, turns long, odd boolean"
                     ).write.parquet(path)
    return spark.read.parquet(path)


def join_records(lines: DataFrame) -> DataFrame:
    """Put records together from the lines of :func:`read_lines`: ``table``, ``header`` of the file, ``record``.

    Every file must close its last quoted field.
    """
    blocks = lines.groupBy("file", "block").agg(F.count_if("odd").alias("in_block"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    headers = lines.where("block = 0 and place = 0").select("file", _without_ending(F.col("line")).alias("header"))
    starts = blocks.select("file", "block", F.coalesce(F.sum("in_block").over(earlier), F.lit(0)).alias("start"))
    placed = (lines.where("block > 0 or place > 0").join(starts.join(headers, "file"), ["file", "block"])
              .withColumn("turn", F.col("start") + F.col("turns")))
    whole = (F.col("turn") % 2 == 0) & ~F.col("odd")
    broken = (placed.where(~whole).groupBy("table", "header", "file", F.floor(F.col("turn") / 2))
              .agg(F.array_sort(F.collect_list(F.struct("block", "place", "line"))).alias("lines"))
              .select("table", "header", F.array_join("lines.line", "\n").alias("record")))
    return (placed.where(whole).select("table", "header", F.col("line").alias("record")).unionByName(broken)
            .withColumn("record", _without_ending(F.col("record"))).where("record != ''"))


def _without_ending(line: Column) -> Column:
    """The line without the carriage return that some systems put before a line feed."""
    return F.when(F.endswith(line, F.lit("\r")), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def _parsed(records: DataFrame, columns: list[str]) -> DataFrame:
    """The fields of records as text, and ``corrupt`` for records with too few or too many."""
    schema = ", ".join([*(f"c{i} string" for i in range(len(columns))), f"{CORRUPT} string"])
    options = {"escape": '"', "multiLine": "true", "columnNameOfCorruptRecord": CORRUPT, "maxCharsPerColumn": "-1"}
    fields = records.select(F.from_csv("record", schema, options).alias("of")).select("of.*")
    return fields.select(*(F.when(~F.col(f"c{i}").isin(NULL_TOKENS), F.col(f"c{i}")).alias(name)
                           for i, name in enumerate(columns)), F.col(CORRUPT).isNotNull().alias(CORRUPT))


def _typed(frame: DataFrame, types: StructType | None) -> tuple[DataFrame, Column]:
    """The columns in their types, and how many values of the frame do not fit."""
    wanted = {field.name: field.dataType for field in types or []}
    columns, lost = [], F.lit(0)
    for name in frame.columns[:-1]:
        text = F.col(f"`{name}`")
        value = text.try_cast(wanted.get(name, StringType()))
        columns.append(value.alias(name))
        if not isinstance(wanted.get(name, StringType()), StringType):
            lost = lost + F.count_if(text.isNotNull() & value.isNull())
    return frame.select(*columns), F.count_if(F.col(CORRUPT)) + lost


def load_csv_tables(spark: SparkSession, directory: str, expected: Iterable[str],
                    types: Mapping[str, StructType] | None = None) -> dict[str, DataFrame]:
    """Every table of the folder by name, with columns named by its header lines.

    Columns are text, or have their type in ``types``. Files of a table may order their
    columns differently; a column that a file lacks is null there.

    Raises ``MissingInputError`` once, naming every missing expected table and every
    unreadable one, expected or not: empty files, text that is not UTF-8, a quoted field
    that never ends, records with too few or too many fields, values of a wrong type.
    """
    names = _csv_names(spark, directory)
    lines = read_lines(spark, directory, names)
    files = lines.groupBy("table", "file").agg(
        (F.count_if("odd") % 2 == 1).alias("open"), F.bool_or(~F.is_valid_utf8("line")).alias("garbled"),
        F.min_by(_without_ending(F.col("line")), F.struct("block", "place")).alias("header"))
    found = files.groupBy("table").agg(F.bool_or("open").alias("open"), F.bool_or("garbled").alias("garbled"),
                                       F.collect_set("header").alias("headers")).collect()
    problems = {name: "empty file" for name in names} | {name: "missing" for name in expected if name not in names}
    records, tables, faults = join_records(lines), {}, []
    for row in found:
        headers = {header: next(csv.reader([header.removeprefix("\ufeff")]), []) for header in row.headers}
        if row.garbled or row.open:
            problems[row.table] = "unreadable (" + ("not UTF-8" if row.garbled else "unterminated quoted field") + ")"
        elif any(not columns or len(set(columns)) < len(columns) for columns in headers.values()):
            problems[row.table] = "unreadable (header without distinct column names)"
        else:
            del problems[row.table]
            frame = None
            for header, columns in headers.items():
                part = _parsed(records.where((F.col("table") == row.table) & (F.col("header") == header)), columns)
                frame = part if frame is None else frame.unionByName(part, allowMissingColumns=True)
            frame = frame.select(*(f"`{name}`" for name in frame.columns if name != CORRUPT), CORRUPT)
            tables[row.table], count = _typed(frame, (types or {}).get(row.table))
            faults.append(frame.agg(count.alias("faults")).select(F.lit(row.table).alias("table"), "faults"))
    for row in _union(faults).where("faults > 0").collect() if faults else []:
        problems[row.table] = f"unreadable ({row.faults} malformed records or values)"
    if problems:
        raise MissingInputError("; ".join(f"{name}: {problem}" for name, problem in sorted(problems.items())))
    return tables


def _union(frames: list[DataFrame]) -> DataFrame:
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.unionByName(frame)
    return whole


def column_manifest(tables: Mapping[str, DataFrame]) -> DataFrame:
    """What arrived: rows, nulls, distinct values and characters of each column of each table.

    ``text_length`` is null for columns that are not text. Equal values are counted before
    they meet, so that a frequent one is no burden for a single task.
    """
    columns, counted = [], []
    for table, frame in tables.items():
        text = {field.name: isinstance(field.dataType, StringType) for field in frame.schema}
        columns += [(table, name, is_text) for name, is_text in text.items()]
        cells = frame.select(F.inline(F.array(*(
            F.struct(F.lit(name).alias("column"),
                     (F.col(f"`{name}`") if is_text else (F.col(f"`{name}`") + 0).cast("string")).alias("value"))
            for name, is_text in text.items()))))
        counted.append(cells.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")).groupBy("column").agg(
            F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
            F.count("value").alias("values"), F.sum(F.length("value") * F.col("n")).alias("characters")
        ).withColumn("table", F.lit(table)))
    spark = next(iter(tables.values())).sparkSession
    known = spark.createDataFrame(columns, "table string, column string, is_text boolean")
    zero = F.lit(0).cast("long")
    return known.join(_union(counted), ["table", "column"], "left").select(
        "table", "column", F.coalesce("rows", zero).alias("row_count"), F.coalesce("nulls", zero).alias("null_count"),
        F.coalesce("values", zero).alias("distinct_count"),
        F.when(F.col("is_text"), F.coalesce("characters", zero)).alias("text_length"))
