"""Registry of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from quarterclose.jobs.archives.close import income_statement_from_archives
from quarterclose.jobs.archives.extract import (
    extract_financial_equity_block,
    extract_operating_adjustment_block,
    extract_other_operating_block,
    extract_tax_block,
    extract_underwriting_block,
)
from quarterclose.jobs.archives.landing import (
    archive_header_audit,
    archive_ingest_status,
    unpack_ledger_archives,
)
from quarterclose.jobs.archives.rolling import close_quarter, roll_close_forward
from quarterclose.jobs.blocks.checks import (
    block_version_changes,
    stored_block_formula_check,
)
from quarterclose.jobs.blocks.consolidation import (
    consolidate_stored_blocks,
    consolidation_readiness,
)
from quarterclose.jobs.blocks.versions import latest_block_files
from quarterclose.jobs.blocks.workbooks import consolidate_block_workbooks
from quarterclose.jobs.imports import (
    import_archives,
    import_block_folders,
    import_registry,
    import_workbooks,
)
from quarterclose.jobs.ledger.lines import clean_ledger_lines, ledger_movements
from quarterclose.jobs.ledger.sampling import ledger_audit_sample
from quarterclose.jobs.ledger.totals import (
    approx_active_operators,
    approx_ledger_profile,
    ledger_control_totals,
)
from quarterclose.jobs.market.peers import loss_ratio_outliers, peer_benchmark
from quarterclose.jobs.market.segments import market_concentration, modality_statement
from quarterclose.jobs.market.trends import loss_streaks, trailing_year_results
from quarterclose.jobs.members.sheet import (
    approx_member_quartiles,
    clean_members,
    member_group_sums,
    member_profile,
)
from quarterclose.jobs.members.workbooks import (
    profile_member_workbooks,
    union_member_workbooks,
    workbook_group_sums,
)
from quarterclose.jobs.models.member_cost import impute_member_cost
from quarterclose.jobs.models.outlook import forecast_claims, predict_net_loss
from quarterclose.jobs.models.peer_groups import operator_peer_groups
from quarterclose.jobs.models.unusual_filings import unusual_filing_scores
from quarterclose.jobs.operating.audit import (
    audit_offender_rows,
    consistency_audit,
    consistency_audit_digest,
)
from quarterclose.jobs.operating.export import export_operating_workbooks
from quarterclose.jobs.operating.report import (
    operating_result,
    operating_result_from_ledger,
    operating_result_from_workbooks,
)
from quarterclose.jobs.operating.rows import clean_movement_rows, operator_name_history
from quarterclose.jobs.quality.balances import (
    balance_continuity_breaks,
    subaccount_reconciliation,
)
from quarterclose.jobs.quality.coverage import block_period_coverage, filing_gaps
from quarterclose.jobs.quality.lines import (
    amount_reading_differences,
    quarantine_ledger_lines,
    repeated_ledger_lines,
)
from quarterclose.jobs.quality.repairs import propose_balance_repairs
from quarterclose.jobs.refilings.merge import merge_refilings
from quarterclose.jobs.refilings.refresh import refresh_statement_incrementally
from quarterclose.jobs.refilings.versions import (
    filing_version_history,
    restatement_impact,
    statement_as_of_instant,
)
from quarterclose.jobs.registry.current import current_registry, registry_match_report
from quarterclose.jobs.registry.enrichment import (
    enrich_archive_movements,
    enriched_movements,
    export_movement_workbooks,
)
from quarterclose.jobs.registry.loading import load_registry_files
from quarterclose.jobs.registry.relations import (
    linked_operator_groups,
    similar_trade_names,
)
from quarterclose.jobs.statements.custom import evaluate_statement_formulas
from quarterclose.jobs.statements.export import (
    export_block_workbooks,
    export_statement_workbooks,
)
from quarterclose.jobs.statements.history import (
    account_matrix,
    operating_result_reconciliation,
    statement_history,
)
from quarterclose.jobs.statements.income import (
    backfill_statement_snapshots,
    income_statement,
    publish_statement_by_period,
)
from quarterclose.jobs.workbooks.intake import (
    check_workbook_columns,
    read_workbook_cells,
)
from quarterclose.streaming.archives import stream_archive_ingest
from quarterclose.streaming.audit import stream_consistency_audit
from quarterclose.streaming.ledger import (
    stream_arrival_monitor,
    stream_income_statement,
    stream_modality_totals,
)
from quarterclose.streaming.refilings import stream_refiling_upsert

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        income_statement_from_archives,
        close_quarter,
        roll_close_forward,
        extract_underwriting_block,
        extract_other_operating_block,
        extract_operating_adjustment_block,
        extract_financial_equity_block,
        extract_tax_block,
        unpack_ledger_archives,
        archive_ingest_status,
        archive_header_audit,
        block_version_changes,
        stored_block_formula_check,
        consolidate_stored_blocks,
        consolidate_block_workbooks,
        consolidation_readiness,
        latest_block_files,
        import_archives,
        import_registry,
        import_workbooks,
        import_block_folders,
        clean_ledger_lines,
        ledger_movements,
        ledger_audit_sample,
        ledger_control_totals,
        approx_ledger_profile,
        approx_active_operators,
        peer_benchmark,
        loss_ratio_outliers,
        modality_statement,
        market_concentration,
        trailing_year_results,
        loss_streaks,
        clean_members,
        member_profile,
        approx_member_quartiles,
        member_group_sums,
        profile_member_workbooks,
        workbook_group_sums,
        union_member_workbooks,
        impute_member_cost,
        forecast_claims,
        predict_net_loss,
        operator_peer_groups,
        unusual_filing_scores,
        consistency_audit,
        consistency_audit_digest,
        audit_offender_rows,
        export_operating_workbooks,
        operating_result,
        operating_result_from_workbooks,
        operating_result_from_ledger,
        clean_movement_rows,
        operator_name_history,
        balance_continuity_breaks,
        subaccount_reconciliation,
        block_period_coverage,
        filing_gaps,
        quarantine_ledger_lines,
        amount_reading_differences,
        repeated_ledger_lines,
        propose_balance_repairs,
        merge_refilings,
        refresh_statement_incrementally,
        restatement_impact,
        filing_version_history,
        statement_as_of_instant,
        current_registry,
        registry_match_report,
        enriched_movements,
        export_movement_workbooks,
        enrich_archive_movements,
        load_registry_files,
        linked_operator_groups,
        similar_trade_names,
        evaluate_statement_formulas,
        export_statement_workbooks,
        export_block_workbooks,
        statement_history,
        operating_result_reconciliation,
        account_matrix,
        income_statement,
        publish_statement_by_period,
        backfill_statement_snapshots,
        read_workbook_cells,
        check_workbook_columns,
        stream_archive_ingest,
        stream_consistency_audit,
        stream_income_statement,
        stream_arrival_monitor,
        stream_modality_totals,
        stream_refiling_upsert,
    )
}
