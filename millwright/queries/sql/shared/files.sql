SELECT
    file_path, modified_at, file_text, feed,
    coalesce(contract_json ->> '$.csv_options.delimiter', chr(9)) AS separator
FROM landing_files
LEFT JOIN source_contracts
    ON starts_with(split_part(file_path, '/', 2), feed) AND ends_with(file_path, '.csv')
