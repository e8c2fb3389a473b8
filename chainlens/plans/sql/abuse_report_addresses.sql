-- uses: risk
SELECT line_id, address FROM abuse_reports
