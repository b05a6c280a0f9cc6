SELECT object_key AS source_file, line, if(malformed, 'malformed', 'bad_attributes') AS reason
FROM ${parsed_lines}
WHERE malformed OR (action = 'purchase' AND attributes_type != 'OBJECT')
