SELECT source, count(*) AS file_count, sum(byte_count)::BIGINT AS byte_count FROM ${log_file_inventory} GROUP BY source
