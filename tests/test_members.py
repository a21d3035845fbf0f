"""Test that the member profile adapts to the input sheet's schema."""

from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from quarterclose.jobs.members.sheet import member_profile
from tests.support.compare import read_output_rows, collect_sorted_tuples


def test_profiles_sheet_with_different_schema_and_no_person_id(
    spark, sample_dir, tmp_path, out_dir
):
    sheet = {
        "row_id": [1, 2, 3, 4, 5],
        "idade": [1, 2, 3, 10, None],
        "desc. (R$)": [Decimal("0.50")] * 5,
        "visto_em": [datetime(1970, 1, 2, 12)] * 5,
        "nota": ["text"] * 5,
    }
    pq.write_table(pa.table(sheet), tmp_path / "plan_members.parquet")
    member_profile(spark, sample_dir, out_dir)
    profile_df = member_profile(spark, str(tmp_path), out_dir)
    assert collect_sorted_tuples(
        profile_df, "column_name", "total", "p25", "p50", "p75", "top_values"
    ) == [
        ("desc. (R$)", 2.0, 0.5, 0.5, 0.5, [0.5] * 4),
        ("idade", 16.0, 1.75, 2.5, 4.75, [10.0, 3.0, 2.0, 1.0]),
        ("visto_em", None, 1.5, 1.5, 1.5, None),
    ]
    assert len(read_output_rows(f"{out_dir}/member_profile")) == 3
