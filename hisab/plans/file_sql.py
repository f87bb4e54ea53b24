"""Plain SQL statements of the file-layout and audit jobs that SQL can state (DuckDB)."""

from hisab.plans.cashflow_sql import POSTED_CTES, POSTED_EXPENSES_CTE

FLATTEN_LEDGER_SQL = f"""WITH {POSTED_CTES}
SELECT ledger_id, 'Income' AS record_type, 1 AS kind_order, seq, date, NULL AS region, NULL AS category,
       NULL AS subcategory, NULL AS subsubcategory, 0.0 AS amount_local, amount AS amount_eur, 1.0 AS rate,
       source, NULL AS type, NULL AS description, NULL AS name, NULL AS address
FROM posted_income
UNION ALL
SELECT ledger_id, 'Expense', 2, seq, date, region, category, subcategory, subsubcategory, amount_local,
       amount_eur, rate, NULL, NULL, NULL, NULL, NULL
FROM posted_expenses
UNION ALL
SELECT ledger_id, 'Investment', 3, seq, date, NULL, category, NULL, NULL, 0.0, amount, 1.0, NULL, type,
       description, name, address
FROM posted_investments
"""

DUPLICATE_EXPENSES_SQL = f"""WITH {POSTED_EXPENSES_CTE}
SELECT ledger_id, date, region, category, subcategory, subsubcategory, amount_local, rate,
       count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq
FROM posted_expenses
GROUP BY ledger_id, date, region, category, subcategory, subsubcategory, amount_local, rate
HAVING count(*) >= 2
"""
