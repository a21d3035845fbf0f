-- uses: typed_lines
SELECT line_id, archive_path, reg_ans, cd_conta_contabil, vl_saldo_inicial, vl_saldo_final,
    if(period IS NULL, ['bad_period'], []) || if(entity_id IS NULL, ['bad_entity'], [])
        || if(account = '', ['bad_account'], []) || if(read_opening IS NULL, ['bad_opening'], [])
        || if(read_closing IS NULL, ['bad_closing'], []) AS reasons
FROM typed_lines
WHERE origin = 'ledger' AND len(reasons) > 0
