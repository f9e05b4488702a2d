"""Warehouse metadata sources: workspace files, column listings, embeddings and report requests."""

import re
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.runtime import get_stage_metric, create_local_df, materialize
from tierhouse.sources.declared import MEGABYTE, SourceTable
from tierhouse.sources.folder import Folder
from tierhouse.sources.task_files import (
    ENTRY_COLUMNS,
    TEXT_COLUMNS,
    list_folders,
    read_texts,
)

# Workspace folder for each kind of file.
METADATA_FOLDER = "metadata/"
SOURCE_FOLDER = "metadata/source_db/"
LANDED_FOLDER = "metadata/ods/"
EXPORT_FOLDER = "exports/"
CONFIG_FOLDER = "config/"
SCRIPT_FOLDER = "output/"

# Matches path components that Spark's file listing treats as hidden and skips.
_HIDDEN_PATH_PATTERN = (
    r"/(?!_metadata|_common_metadata)(?:\.|(?:_[^/=]*|[^/]*\._COPYING_)(?:/|\z))"
)
# Long texts and vectors fill a Parquet row group with few rows, and row groups are not splittable.
_ROW_GROUP_BYTES = 128 * MEGABYTE

FILES = SourceTable(
    "meta_file",
    "工作区文件",
    [
        ("path", "string", "相对路径"),
        ("content", "string", "文件全文"),
        ("modified_at", "timestamp_ntz", "修改时间"),
    ],
    key="path",
    split_bytes=_ROW_GROUP_BYTES,
)

COLUMN_LISTING = SourceTable(
    "info_column",
    "源库字段清单",
    [
        ("table_schema", "string", "库名"),
        ("table_name", "string", "表名"),
        ("ordinal_position", "int", "字段序号"),
        ("column_name", "string", "字段名"),
        ("data_type", "string", "字段类型"),
        ("is_nullable", "string", "是否可空"),
        ("column_default", "string", "默认值"),
        ("column_comment", "string", "字段注释"),
        ("column_key", "string", "键类型"),
    ],
    key="ordinal_position",
)

TABLE_VECTORS = SourceTable(
    "meta_vector",
    "表描述向量",
    [
        ("id", "bigint", "向量ID"),
        ("table_name", "string", "表名"),
        ("embedding", "array<float>", "向量"),
    ],
)

REQUESTS = SourceTable(
    "report_request",
    "报表需求",
    [
        ("request_id", "bigint", "需求ID"),
        ("request_text", "string", "需求原文"),
        ("embedding", "array<float>", "需求向量"),
        (
            "entities",
            "array<struct<entity:string,embedding:array<float>>>",
            "需求中的业务实体",
        ),
    ],
    key="request_id",
)

FORMS = SourceTable(
    "report_form",
    "报表申请单",
    [
        ("form_id", "bigint", "申请ID"),
        ("kind", "string", "申请类型"),
        ("title", "string", "报表名称"),
        ("subject", "string", "主题"),
        ("fields", "array<string>", "字段"),
        (
            "filters",
            "array<struct<field:string,op:string,operands:array<string>>>",
            "筛选条件",
        ),
        ("metrics", "array<struct<op:string,field:string>>", "指标"),
        ("threshold", "decimal(18,2)", "首个指标的下限"),
        ("top_n", "int", "每个租户保留的行数"),
        ("lowest_first", "boolean", "是否从低到高"),
    ],
    key="form_id",
)

# File, vector and request sources for requests about the purchasing platform.
PURCHASING_FILES = replace(FILES, name="purchasing_meta_file")
PURCHASING_VECTORS = replace(TABLE_VECTORS, name="purchasing_meta_vector")
PURCHASING_REQUESTS = replace(REQUESTS, name="purchasing_request")

DOCUMENTS = SourceTable(
    "documents",
    "文本",
    [("doc_id", "bigint", "文本ID"), ("text", "string", "正文")],
    key="doc_id",
    split_bytes=_ROW_GROUP_BYTES,
)


def read_workspace(spark: SparkSession, path: str) -> DataFrame:
    """Read a workspace as ``(path, content)`` rows from a ``meta_file`` table, stored catalog or directory tree."""
    root_folder = Folder(spark, path)
    if root_folder.exists(f"{FILES.name}.parquet"):
        return FILES.read_spread(spark, path)
    if root_folder.first_match("folder=*"):
        return documents_as_files(
            spark.read.text(path).withColumnRenamed("value", "document")
        )
    return read_file_tree(spark, path)


def documents_as_files(documents_df: DataFrame) -> DataFrame:
    """Convert the ``(document, folder)`` rows of a stored catalog to workspace files."""
    return documents_df.selectExpr(
        f"concat('{METADATA_FOLDER}', folder, '/stored.json') AS path",
        "document AS content",
    )


def read_file_tree(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read a workspace's folders, one row per file, with paths relative to ``root``.

    Spark skips empty files, as well as files and folders whose names start with a dot or an
    underscore. If there are any, executors list the tree and read those files through ``pyarrow.fs``.
    """
    root_folder = Folder(spark, root)
    expected_folders = (METADATA_FOLDER, EXPORT_FOLDER, CONFIG_FOLDER, SCRIPT_FOLDER)
    folders = [name for name in expected_folders if root_folder.exists(name)]
    if not folders:
        raise FileNotFoundError(
            f"{root} holds neither {FILES.name}.parquet nor any of {', '.join(expected_folders)}"
        )
    visible_df = read_visible_files(spark, root_folder, folders)
    if visible_df.count() == sum(map(root_folder.file_count, folders)):
        return visible_df

    skipped_df = _list_files_distributed(spark, root_folder, folders).filter(
        (F.col("size") == 0) | F.col("path").rlike(_HIDDEN_PATH_PATTERN)
    )
    repartitioned_df = skipped_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    contents_df = repartitioned_df.mapInArrow(
        partial(read_texts, root_folder.location), TEXT_COLUMNS
    )
    return visible_df.union(
        contents_df.select(
            "path", "content", F.timestamp_millis("millis").cast("timestamp_ntz")
        )
    )


def read_visible_files(
    spark: SparkSession, root_folder: Folder, folders: Sequence[str]
) -> DataFrame:
    """Recursively read the files visible to Spark under ``folders`` as ``(path, content, modified_at)`` rows."""
    escaped_paths = [
        re.sub(r"[][{}*?]", r"\\\g<0>", root_folder.uri(folder)) for folder in folders
    ]
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(escaped_paths)
    )
    return files_df.select(
        F.substr("path", F.lit(len(root_folder.uri("")) + 1)).alias("path"),
        F.col("content").cast("string"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


def _list_files_distributed(
    spark: SparkSession, root_folder: Folder, folders: Sequence[str]
) -> DataFrame:
    """List all files under ``folders`` breadth-first, distributing each level's folders across tasks."""
    pending_df = create_local_df(
        spark, [(folder.rstrip("/"),) for folder in folders], "path string"
    )
    levels = []
    while not levels or get_stage_metric(levels[-1], "folders"):
        repartitioned_df = pending_df.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        entries_df = repartitioned_df.mapInArrow(
            partial(list_folders, root_folder.location), ENTRY_COLUMNS
        )
        levels.append(materialize(entries_df, folders="count_if(NOT is_file)"))
        pending_df = levels[-1].filter("NOT is_file")
    return reduce(DataFrame.union, levels).filter("is_file")
