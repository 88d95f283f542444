"""Account matching on identity documents in plain DuckDB SQL."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from martworks.identity.documents import PERSONAL_DETAILS
from martworks.sources.sql import CUSTOMERS

CUSTOMER_SAME_AS_GROUPS = f"""
WITH RECURSIVE documents AS (
    SELECT DISTINCT customer_id, kind,
           nullif(translate(replace(number, ' ', ''), '{ascii_lowercase}', '{ascii_uppercase}'), '') AS number
    FROM (SELECT customer_id, 'passport' AS kind, passport AS number FROM customer_feed
          UNION ALL SELECT customer_id, 'licence', licence_num FROM customer_feed)
    WHERE customer_id IS NOT NULL),
ties AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other_id FROM documents a JOIN documents b USING (kind, number)),
chains AS (
    SELECT customer_id, customer_id AS other_id FROM documents
    UNION SELECT chains.customer_id, ties.other_id FROM chains JOIN ties ON chains.other_id = ties.customer_id)
SELECT customer_id, min(other_id) AS master_id, count(*) AS group_size FROM chains GROUP BY customer_id
"""

_LAST_KNOWN_DETAILS = ", ".join(
    f"last({name} ORDER BY changed_dttm, record_id) FILTER (replace({name}::VARCHAR, ' ', '') <> '') AS {name}"
    for name in PERSONAL_DETAILS
)

CUSTOMER_GOLDEN_RECORDS = f"""
SELECT master_id, count(*) AS account_cnt, {_LAST_KNOWN_DETAILS}
FROM {CUSTOMERS} JOIN ({CUSTOMER_SAME_AS_GROUPS}) USING (customer_id) GROUP BY master_id
"""
