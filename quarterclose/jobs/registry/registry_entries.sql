-- The registry rows that have a valid id.
-- uses: plain_numbers, white_space
SELECT operator_registry.*, whole AS entity_id,
    nullif(trim(nome_fantasia, (FROM white_space)), '') AS trade_name,
    nullif(trim(modalidade, (FROM white_space)), '') AS modality
FROM operator_registry JOIN plain_numbers ON text = registro_operadora AND whole IS NOT NULL
