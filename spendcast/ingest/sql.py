"""DuckDB SQL reference implementations of the ingest queries, used by the tests."""

from spendcast.sql import latest_per_key_sql

_CHECKED_LINES = """(
    SELECT *, coalesce(trim(invoice_no, ' ') = '', true) AS no_number,
           coalesce(invoice_date < '2000-01-01' OR invoice_date > extracted_at, true) AS no_date,
           coalesce(NOT isfinite(sale_price), true) AS no_price
    FROM invoice_lines)"""

EXTRACT_REPORT = f"""
    SELECT *, bad_invoice_no + bad_date + bad_price + repeated_rows = 0 AS passed,
           if(passed, row_count, 0) AS published_rows
    FROM (SELECT extracted_at, count(*) AS row_count, count(*) FILTER (no_number) AS bad_invoice_no,
                 count(*) FILTER (no_date) AS bad_date, count(*) FILTER (no_price) AS bad_price,
                 count(*) - count(DISTINCT line_id) AS repeated_rows
          FROM {_CHECKED_LINES} GROUP BY ALL)"""

CURRENT_LINES = f"""
    SELECT line_id, customer_id, invoice_no, invoice_date, if(isfinite(sale_price), sale_price, NULL) AS sale_price,
           first_extracted_at, extracted_at AS last_extracted_at
    FROM {latest_per_key_sql("invoice_lines", "line_id", "extracted_at DESC")}
    JOIN (SELECT line_id, min(extracted_at) AS first_extracted_at FROM invoice_lines GROUP BY ALL) USING (line_id)"""

QUARANTINED_LINES = f"""
    SELECT line_id, extracted_at,
           concat_ws(',', if(no_number, 'bad_invoice_no', NULL), if(no_date, 'bad_date', NULL),
                     if(no_price, 'bad_price', NULL), if(copies > 1, 'repeated', NULL)) AS reasons,
           copies, if(reasons = 'repeated', copies - 1, copies) AS quarantined_copies
    FROM (SELECT line_id, extracted_at, no_number, no_date, no_price, count(*) AS copies
          FROM {_CHECKED_LINES} GROUP BY ALL)
    WHERE reasons <> ''"""
