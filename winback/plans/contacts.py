"""Jobs on whom the shop writes to, and what."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from winback.functions.text import WHITE_SPACE
from winback.operators import contacts
from winback.operators.message_audit import message_audit
from winback.plans.common import tables


def contact_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that share an email address or phone number, so that nobody is reminded twice."""
    return contacts.contact_groups(tables(spark, tables_dir).users)


def message_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored offer messages that break a writing rule, with the rule."""
    t = tables(spark, tables_dir)
    return message_audit(t.sent_offers, t.users, t.products)


# Reference SQL (DuckDB) for the jobs above; see ``winback.plans.common``.

CONTACT_GROUPS_SQL = f"""WITH RECURSIVE
c AS (SELECT user_id, 'email' AS kind, lower(trim(email, '{WHITE_SPACE}')) AS value FROM users
      UNION SELECT user_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM users),
links AS (SELECT DISTINCT a.user_id, b.user_id AS other FROM c a JOIN c b USING (kind, value) WHERE value <> ''),
reach AS (SELECT user_id, user_id AS other FROM users
          UNION SELECT r.user_id, l.other FROM reach r JOIN links l ON l.user_id = r.other)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id"""

MESSAGE_AUDIT_SQL = f"""WITH m AS (
  SELECT DISTINCT offer_id, message_type, discount_applied, message_text AS t,
         regexp_extract(u.name, '[^{WHITE_SPACE}]+') AS first_word, trim(p.name, '{WHITE_SPACE}') AS title,
         CAST(regexp_extract_all(message_text, '([0-9]+(\\.[0-9]+)?)%', 1) AS DOUBLE[]) AS percentages,
         len(regexp_extract_all(message_text, '[.!?]+([{WHITE_SPACE}]+|$)')) AS ends,
         regexp_matches(message_text, '[.!?][{WHITE_SPACE}]*$') AS complete
  FROM sent_offers o LEFT JOIN users u USING (user_id) LEFT JOIN products p ON p.product_id = o.product_id),
full_text AS (SELECT * FROM m WHERE trim(t, '{WHITE_SPACE}') <> '')
SELECT offer_id, 'no_text' AS fault FROM m WHERE coalesce(trim(t, '{WHITE_SPACE}'), '') = ''
UNION SELECT offer_id, 'no_name' FROM full_text WHERE first_word <> '' AND NOT contains(t, first_word)
UNION SELECT offer_id, 'no_product' FROM full_text WHERE title <> '' AND NOT contains(t, title)
UNION SELECT offer_id, 'no_discount' FROM full_text
  WHERE message_type = 'discount' AND NOT list_contains(percentages, CAST(discount_applied AS DOUBLE))
UNION SELECT offer_id, 'discount_in_nudge' FROM full_text WHERE message_type <> 'discount' AND len(percentages) > 0
UNION SELECT offer_id, 'too_long' FROM full_text WHERE ends + CASE WHEN complete THEN 0 ELSE 1 END > 4"""
