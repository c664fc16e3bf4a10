-- uses: protocol_table_extended
-- omits: id
SELECT * FROM protocol_table_extended
