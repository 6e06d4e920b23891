-- uses: record_outcomes
SELECT * FROM record_outcomes WHERE source = 'log_lines'
