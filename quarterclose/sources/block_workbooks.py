"""Decode and validate stored block workbooks, which are edited manually."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterclose.functions.numbers import AMOUNT_TYPE, lenient_amount
from quarterclose.operators.frames import with_columns_no_inline
from quarterclose.plans.chart import BLOCKS, STATEMENT_MEASURES, Block
from quarterclose.plans.headers import STATEMENT_HEADERS, get_statement_headers
from quarterclose.sources.decoding import HEADER, OUTCOME, RECORD
from quarterclose.sources.workbooks import decode_workbooks

# Maps each amount column of ``block_rows`` to its workbook header.
AMOUNT_HEADERS = {
    block.stored_columns[measure]: header
    for block in BLOCKS
    for measure, header in get_statement_headers(block.measures).items()
}
ROW_COLUMNS = ["file_id", "reg_ans", "trimestre", *AMOUNT_HEADERS]


def get_required_headers(block: Block) -> list[str]:
    """Return the headers required to consolidate a block: its keys, statement measures and total."""
    statement_measures = [
        measure for measure in block.measures if measure in STATEMENT_MEASURES
    ]
    return list(
        get_statement_headers(
            ["entity_id", "period", *statement_measures, block.total]
        ).values()
    )


def decode_block_workbooks(workbooks_df: DataFrame) -> DataFrame:
    """Decode workbooks into ``ROW_COLUMNS`` plus the metadata needed by :func:`validate_block_files`.

    Numeric cells are rounded to cents, and text cells are parsed like ledger amounts.
    """
    leftmost_cells = F.filter("cells", lambda cell: cell["is_leftmost"])
    cell_map = F.map_from_entries(
        F.transform(leftmost_cells, lambda cell: F.struct(cell["header"], cell))
    )
    df = with_columns_no_inline(
        decode_workbooks(workbooks_df.select("file_id", "content")), {"under": cell_map}
    )
    cells_by_header = F.col("under")

    def is_text(header: str) -> Column:
        return (
            cells_by_header[header].isNotNull()
            & cells_by_header[header]["number"].isNull()
        )

    def parse_amount(header: str) -> Column:
        text = cells_by_header[header]["text"]
        return F.when(is_text(header), lenient_amount(text)).otherwise(
            text.try_cast(AMOUNT_TYPE)
        )

    text_totals = [
        F.when(is_text(STATEMENT_HEADERS[block.total]), block.name) for block in BLOCKS
    ]
    return df.select(
        "file_id",
        "kind",
        "n_records",
        "error",
        F.when(F.col("kind") == HEADER, F.map_keys(cells_by_header)).alias("headers"),
        F.when(F.col("kind") == RECORD, F.array_compact(F.array(*text_totals))).alias(
            "text_totals"
        ),
        cells_by_header[STATEMENT_HEADERS["entity_id"]]["text"].alias("reg_ans"),
        cells_by_header[STATEMENT_HEADERS["period"]]["text"].alias("trimestre"),
        *[
            parse_amount(header).alias(column)
            for column, header in AMOUNT_HEADERS.items()
        ],
    )


def validate_block_files(files_df: DataFrame, decoded_df: DataFrame) -> DataFrame:
    """Validate each file against its ``block``, adding ``n_rows`` and a rejection reason ``fault`` (null if valid)."""
    file_stats = decoded_df.groupBy("file_id").agg(
        F.bool_or(F.col("kind") == OUTCOME).alias("is_present"),
        F.max("n_records").alias("n_rows"),
        F.max("error").alias("error"),
        F.flatten(F.collect_list("headers")).alias("headers"),
        F.flatten(F.collect_set("text_totals")).alias("text_totals"),
    )
    required = F.coalesce(
        *[
            F.when(F.col("block") == block.name, F.lit(get_required_headers(block)))
            for block in BLOCKS
        ]
    )
    missing = F.array_except(required, "headers")
    reject_reason = (
        F.when(F.col("is_present").isNull(), "absent")
        .when(F.col("error").isNotNull(), F.concat(F.lit("unreadable: "), "error"))
        .when(
            F.size(missing) > 0,
            F.concat(F.lit("lacks headers: "), F.array_join(missing, ", ")),
        )
        .when(F.array_contains("text_totals", F.col("block")), "text in its total")
    )
    return files_df.join(file_stats, "file_id", "left").select(
        *files_df.columns, "n_rows", reject_reason.alias("fault")
    )
