"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is one SELECT over the raw tables, registered as views
under their own names. They are written independently of the Spark
jobs, straight from the rules the jobs implement, and the test suite
compares every job with its constant. Shared steps are common table
expressions composed below.
"""

from __future__ import annotations

# ---------------------------------------------------------------------------
# Scalar expressions


def _trim_ws(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _parse_amount(x: str) -> str:
    plain = f"replace(replace({_trim_ws(x)}, '.', ''), ',', '.')"
    return (
        f"CASE WHEN regexp_matches({plain}, '^[+-]?([0-9]+(\\.[0-9]{{0,2}})?|\\.[0-9]{{1,2}})$') "
        f"THEN TRY_CAST({plain} AS DECIMAL(18,2)) END"
    )


def _leading_int(x: str) -> str:
    return f"TRY_CAST(regexp_extract({_trim_ws(x)}, '^([0-9]+)', 1) AS INTEGER)"


def _strict_int(x: str) -> str:
    return f"CASE WHEN regexp_matches({_trim_ws(x)}, '^[+-]?[0-9]+$') THEN TRY_CAST({_trim_ws(x)} AS INTEGER) END"


def _digits(x: str) -> str:
    return f"regexp_replace({x}, '[^0-9]', '', 'g')"


def _check(d: str, weights: tuple[int, ...]) -> str:
    total = " + ".join(f"(ascii(substr({d}, {i + 1}, 1)) - 48) * {w}" for i, w in enumerate(weights))
    return f"(CASE WHEN ({total}) % 11 < 2 THEN 0 ELSE 11 - ({total}) % 11 END)"


def _cnpj_failure(x: str) -> str:
    d = _digits(x)
    w13 = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
    w14 = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
    return (
        f"CASE WHEN {d} IS NULL OR length({d}) = 0 THEN 'missing' "
        f"WHEN length({d}) <> 14 THEN 'length' "
        f"WHEN {d} = repeat(substr({d}, 1, 1), 14) THEN 'repeated digit' "
        f"WHEN ascii(substr({d}, 13, 1)) - 48 <> {_check(d, w13)} "
        f"OR ascii(substr({d}, 14, 1)) - 48 <> {_check(d, w14)} THEN 'check digit' END"
    )


def _clean_state(x: str) -> str:
    cut = f"(CASE WHEN {x} IN ('N/D', 'nan', 'None') THEN NULL ELSE substr({x}, 1, 2) END)"
    return f"CASE WHEN {cut} IN ('No', 'na') THEN NULL ELSE {cut} END"


def _fold(x: str) -> str:
    return f"translate(lower({x}), 'áàâãéêíóôõúüç', 'aaaaeeiooouuc')"


def _contains_like(text: str, term: str) -> str:
    return f"{_fold(text)} LIKE '%' || replace({_fold(term)}, '\\', '\\\\') || '%' ESCAPE '\\'"


# ---------------------------------------------------------------------------
# Shared steps

MEMBER_STATUS_CTE = f"""
member_status AS (
  SELECT member_id, archive_path, member_name, published_at, readable,
         TRY_CAST(split_part(archive_path, '/', 1) AS INTEGER) AS year,
         TRY_CAST(regexp_extract(regexp_extract(archive_path, '[^/]*$'), '([0-9])T', 1) AS INTEGER) AS quarter,
         regexp_extract(archive_path, '[^/]*$') AS period_label,
         list_transform(header, lambda x: upper({_trim_ws('x')})) AS nh,
         coalesce(list_contains(list_transform(header, lambda x: upper({_trim_ws('x')})), 'DESCRICAO'), false) AS has_desc,
         row_number() OVER (PARTITION BY archive_path, member_name ORDER BY published_at DESC, member_id DESC) AS vrank
  FROM ledger_members
),
member_reason AS (
  SELECT *, CASE
      WHEN NOT readable THEN 'unreadable'
      WHEN NOT (lower(member_name) LIKE '%.csv' OR lower(member_name) LIKE '%.txt') THEN 'not delimited'
      WHEN vrank > 1 THEN 'superseded'
      WHEN NOT coalesce(list_contains(nh, 'CD_CONTA_CONTABIL') AND list_contains(nh, 'VL_SALDO_FINAL'), false)
        THEN 'missing column'
    END AS reason
  FROM member_status
),
counted AS (SELECT * FROM member_reason WHERE reason IS NULL)"""

COUNTED_LINES_CTE = f"""
{MEMBER_STATUS_CTE},
distinct_lines AS (SELECT DISTINCT * FROM ledger_lines),
counted_lines AS (
  SELECT l.*, c.year, c.quarter, c.period_label, c.has_desc, {_trim_ws('l.cd_conta_contabil')} AS account
  FROM distinct_lines l JOIN counted c USING (member_id)
),
kept AS (
  SELECT *, {_parse_amount('vl_saldo_final')} AS amount, {_leading_int('reg_ans')} AS operator_id
  FROM counted_lines
  WHERE extra_fields IS NULL AND starts_with(account, '4')
    AND (NOT has_desc OR coalesce(upper(descricao) LIKE '%EVENTO%' OR upper(descricao) LIKE '%SINISTRO%', false))
)"""

CONSOLIDATED_CTE = f"""
{COUNTED_LINES_CTE},
consolidated AS (
  SELECT member_id, line_no, 'N/D' AS cnpj,
         coalesce('Reg. ANS ' || CAST(operator_id AS VARCHAR), 'Desconhecida') AS legal_name,
         period_label, year, quarter, amount, operator_id
  FROM kept
)"""

REGISTRY_FILES_CTE = f"""
registry_keyed_files AS (
  SELECT *, CASE
      WHEN list_contains(nh, 'REGISTRO_OPERADORA') THEN 'REGISTRO_OPERADORA'
      WHEN list_contains(nh, 'REG_ANS') THEN 'REG_ANS'
      WHEN list_contains(nh, 'CD_OPERADORA') THEN 'CD_OPERADORA'
      WHEN list_contains(nh, 'REGISTRO') THEN 'REGISTRO'
      WHEN list_contains(nh, 'REGISTRO_ANS') THEN 'REGISTRO_ANS'
    END AS key_header
  FROM (SELECT *, list_transform(header, lambda x: upper({_trim_ws('x')})) AS nh FROM registry_files)
)"""

REGISTRY_CTE = f"""
{REGISTRY_FILES_CTE},
chosen_file AS (
  SELECT file_id FROM registry_files WHERE lower(file_name) LIKE '%.csv' ORDER BY file_name DESC LIMIT 1
),
registry_keyed_rows AS (
  SELECT *, {_strict_int('reg_key')} AS operator_id,
         row_number() OVER (PARTITION BY {_strict_int('reg_key')} ORDER BY line_no) AS rn
  FROM registry_rows WHERE file_id IN (SELECT file_id FROM chosen_file)
),
registry AS (
  SELECT operator_id, {_digits('cnpj')} AS cnpj, razao_social AS legal_name, modalidade AS modality, uf AS state
  FROM registry_keyed_rows WHERE operator_id IS NOT NULL AND rn = 1
)"""

ENRICHED_CTE = f"""
{CONSOLIDATED_CTE},
{REGISTRY_CTE},
flagged AS (
  SELECT c.member_id, c.line_no,
         coalesce(r.cnpj, 'N/D') AS cnpj,
         coalesce(r.legal_name, c.legal_name) AS legal_name,
         c.period_label, c.year, c.quarter,
         coalesce(c.amount, CAST(0 AS DECIMAL(18,2))) AS amount,
         c.operator_id,
         coalesce(r.modality, 'N/D') AS modality,
         coalesce(r.state, 'N/D') AS state,
         r.operator_id IS NOT NULL AS matched,
         c.amount IS NULL AS amount_was_null,
         CASE WHEN r.operator_id IS NULL THEN 'unmatched' ELSE {_cnpj_failure('r.cnpj')} END AS invalid_reason
  FROM consolidated c LEFT JOIN registry r USING (operator_id)
  WHERE c.operator_id IS NOT NULL
),
enriched AS (
  SELECT member_id, line_no, cnpj, legal_name, period_label, year, quarter, amount, operator_id,
         modality, state, invalid_reason IS NULL AS cnpj_valid
  FROM flagged
)"""

STAR_CTE = f"""
{ENRICHED_CTE},
operators AS (
  SELECT operator_id, cnpj, legal_name, modality, {_clean_state('state')} AS state
  FROM (
    SELECT *, row_number() OVER (PARTITION BY operator_id ORDER BY year DESC, quarter DESC, member_id, line_no) AS rn
    FROM enriched
  ) WHERE rn = 1
),
expenses AS (
  SELECT member_id, line_no, operator_id, period_label, year, quarter, amount
  FROM consolidated WHERE operator_id IS NOT NULL
),
op_period AS (
  SELECT operator_id, year, quarter, CAST(sum(amount) AS DECIMAL(28,2)) AS total, count(*) AS lines,
         count(amount) AS amount_lines
  FROM expenses GROUP BY ALL
),
bounds AS (
  SELECT min(year * 10 + quarter) AS first_key, max(year * 10 + quarter) AS last_key FROM expenses
)"""

# ---------------------------------------------------------------------------
# Ledger jobs

CONSOLIDATE_EXPENSES = f"WITH {CONSOLIDATED_CTE} SELECT * FROM consolidated"

CONSOLIDATE_LATEST_QUARTERS = f"""WITH {CONSOLIDATED_CTE},
latest AS (SELECT DISTINCT year, quarter FROM counted ORDER BY year DESC, quarter DESC LIMIT 3)
SELECT * FROM consolidated WHERE (year, quarter) IN (SELECT (year, quarter) FROM latest)"""

NONZERO_EXPENSE_LINES = f"WITH {CONSOLIDATED_CTE} SELECT * FROM consolidated WHERE amount IS DISTINCT FROM 0"

INGEST_REJECTS = f"""WITH {MEMBER_STATUS_CTE}
SELECT member_id, archive_path, member_name, reason FROM member_reason WHERE reason IS NOT NULL"""

MEMBER_PERIODS = f"""WITH {MEMBER_STATUS_CTE}
SELECT member_id, year, quarter, period_label, year * 10 + quarter AS period_key FROM member_status"""

PARSE_AMOUNTS = f"""SELECT member_id, line_no, {_parse_amount('vl_saldo_inicial')} AS opening,
  {_parse_amount('vl_saldo_final')} AS closing FROM (SELECT DISTINCT * FROM ledger_lines)"""

EXTRACT_OPERATOR_IDS = f"""SELECT member_id, line_no, {_leading_int('reg_ans')} AS operator_id
FROM (SELECT DISTINCT * FROM ledger_lines)"""

DUPLICATE_LEDGER_LINES = """SELECT member_id, line_no, count(*) AS copies FROM ledger_lines
GROUP BY member_id, line_no HAVING count(*) > 1"""

AMOUNT_PARSE_FAILURES = f"""WITH {COUNTED_LINES_CTE}
SELECT vl_saldo_final AS raw, count(*) AS lines FROM kept
WHERE vl_saldo_final IS NOT NULL AND amount IS NULL GROUP BY vl_saldo_final"""

DESCRIPTION_FILTER_AUDIT = f"""WITH {COUNTED_LINES_CTE}
SELECT descricao, has_desc AS has_column,
  NOT has_desc OR coalesce(upper(descricao) LIKE '%EVENTO%' OR upper(descricao) LIKE '%SINISTRO%', false) AS kept,
  count(*) AS lines
FROM counted_lines WHERE extra_fields IS NULL AND starts_with(account, '4')
GROUP BY descricao, has_desc"""

LEDGER_QUALITY_COUNTS = f"""WITH {COUNTED_LINES_CTE},
r AS (SELECT year, quarter, count(*) AS lines_read, count_if(extra_fields IS NOT NULL) AS overlong_dropped
      FROM counted_lines GROUP BY year, quarter),
k AS (SELECT year, quarter, count(*) AS kept, count_if(amount = 0) AS zero_amount,
             count_if(amount < 0) AS negative_amount, count_if(amount IS NULL) AS null_amount,
             count_if(operator_id IS NULL) AS null_operator
      FROM kept GROUP BY year, quarter)
SELECT r.year, r.quarter, r.lines_read, r.overlong_dropped,
  coalesce(k.kept, 0) AS kept, coalesce(k.zero_amount, 0) AS zero_amount,
  coalesce(k.negative_amount, 0) AS negative_amount, coalesce(k.null_amount, 0) AS null_amount,
  coalesce(k.null_operator, 0) AS null_operator
FROM r LEFT JOIN k USING (year, quarter)"""

LEAF_ACCOUNT_EXPENSES = f"""WITH {COUNTED_LINES_CTE},
k AS (SELECT * FROM kept WHERE operator_id IS NOT NULL),
flag AS (
  SELECT k.*, EXISTS (
    SELECT 1 FROM k AS o WHERE o.member_id = k.member_id AND o.operator_id = k.operator_id
      AND length(o.account) > length(k.account) AND starts_with(o.account, k.account)
  ) AS is_parent FROM k
)
SELECT operator_id, year, quarter, count(*) AS lines, count_if(NOT is_parent) AS leaf_lines,
  CAST(sum(amount) AS DECIMAL(28,2)) AS all_total,
  CAST(sum(CASE WHEN NOT is_parent THEN amount END) AS DECIMAL(28,2)) AS leaf_total
FROM flag GROUP BY operator_id, year, quarter"""

QUARTER_MOVEMENTS = f"""WITH {COUNTED_LINES_CTE},
k AS (SELECT *, {_parse_amount('vl_saldo_inicial')} AS opening FROM kept WHERE operator_id IS NOT NULL),
leaf AS (SELECT * FROM k WHERE NOT EXISTS (
  SELECT 1 FROM k AS o WHERE o.member_id = k.member_id AND o.operator_id = k.operator_id
    AND length(o.account) > length(k.account) AND starts_with(o.account, k.account)))
SELECT operator_id, year, quarter, count(*) AS leaf_lines, count_if(amount IS NULL OR opening IS NULL) AS incomplete_lines,
  CAST(coalesce(sum(amount - opening), 0) AS DECIMAL(28,2)) AS movement
FROM leaf GROUP BY operator_id, year, quarter"""

EXPENSES_BY_ACCOUNT = f"""WITH {COUNTED_LINES_CTE},
a AS (SELECT DISTINCT account FROM kept),
p AS (SELECT a.account, arg_max(o.account, length(o.account)) AS parent
      FROM a JOIN a AS o ON starts_with(a.account, o.account) AND a.account <> o.account GROUP BY a.account),
d AS (SELECT account, descricao, row_number() OVER (PARTITION BY account ORDER BY count(*) DESC, descricao) AS rn
      FROM kept WHERE descricao IS NOT NULL GROUP BY account, descricao)
SELECT k.account, k.year, k.quarter, any_value(p.parent) AS parent, any_value(d.descricao) AS description,
  count(DISTINCT k.operator_id) AS operators, CAST(coalesce(sum(k.amount), 0) AS DECIMAL(28,2)) AS total
FROM kept k LEFT JOIN p ON p.account = k.account LEFT JOIN d ON d.account = k.account AND d.rn = 1
GROUP BY k.account, k.year, k.quarter"""

UNUSUAL_AMOUNTS = f"""WITH {COUNTED_LINES_CTE},
k AS (SELECT * FROM kept WHERE operator_id IS NOT NULL AND amount IS NOT NULL),
g AS (SELECT operator_id, account, list_sort(list(amount)) AS v, count(*) - 1 AS last FROM k GROUP BY ALL HAVING count(*) >= 8),
q AS (SELECT operator_id, account,
        v[last // 4 + 1] + (last % 4) * (v[least(last // 4 + 2, last + 1)] - v[last // 4 + 1]) * 0.25 AS q1,
        v[3 * last // 4 + 1] + (3 * last % 4) * (v[least(3 * last // 4 + 2, last + 1)] - v[3 * last // 4 + 1]) * 0.25 AS q3
      FROM g),
b AS (SELECT operator_id, account, CAST(q1 - 1.5 * (q3 - q1) AS DECIMAL(28,5)) AS lower, CAST(q3 + 1.5 * (q3 - q1) AS DECIMAL(28,5)) AS upper FROM q)
SELECT member_id, line_no, operator_id, account, year, quarter, amount, lower, upper
FROM k JOIN b USING (operator_id, account) WHERE amount < lower OR amount > upper"""

EXPENSE_TOTAL_REVISIONS = f"""WITH {MEMBER_STATUS_CTE},
own AS (SELECT * FROM member_status WHERE readable AND (lower(member_name) LIKE '%.csv' OR lower(member_name) LIKE '%.txt')
          AND list_contains(nh, 'CD_CONTA_CONTABIL') AND list_contains(nh, 'VL_SALDO_FINAL')),
s AS (SELECT member_id, {_leading_int('reg_ans')} AS operator_id, year, quarter, coalesce(sum({_parse_amount('vl_saldo_final')}), 0) AS total
      FROM (SELECT DISTINCT * FROM ledger_lines) JOIN own USING (member_id)
      WHERE extra_fields IS NULL AND starts_with({_trim_ws('cd_conta_contabil')}, '4')
        AND (NOT has_desc OR coalesce(upper(descricao) LIKE '%EVENTO%' OR upper(descricao) LIKE '%SINISTRO%', false))
      GROUP BY ALL HAVING {_leading_int('reg_ans')} IS NOT NULL),
m AS (SELECT moment, row_number() OVER (ORDER BY moment) AS i FROM (SELECT published_at AS moment FROM ledger_members UNION SELECT recalled_at FROM ledger_recalls)),
newest AS (SELECT m.i, m.moment, v.*, row_number() OVER (PARTITION BY m.i, archive_path, member_name ORDER BY published_at DESC, member_id DESC) AS n
           FROM m JOIN ledger_members v ON v.published_at <= m.moment),
counting AS (SELECT * FROM newest c WHERE n = 1 AND NOT EXISTS (
  SELECT 1 FROM ledger_recalls r WHERE r.archive_path = c.archive_path AND r.member_name = c.member_name
    AND r.recalled_at >= c.published_at AND r.recalled_at <= c.moment)),
t AS (SELECT i, operator_id, year, quarter, sum(total) AS total FROM counting JOIN s USING (member_id) GROUP BY ALL),
runs AS (SELECT *, i - row_number() OVER (PARTITION BY operator_id, year, quarter, total ORDER BY i) AS run FROM t),
r AS (SELECT operator_id, year, quarter, total, min(i) AS first, max(i) + 1 AS after FROM runs GROUP BY operator_id, year, quarter, total, run)
SELECT operator_id, year, quarter, f.moment AS valid_from, e.moment AS valid_to, CAST(total AS DECIMAL(28,2)) AS total
FROM r JOIN m f ON f.i = r.first LEFT JOIN m e ON e.i = r.after"""

MISSING_FILINGS = f"""WITH {COUNTED_LINES_CTE},
{REGISTRY_FILES_CTE},
filed AS (SELECT DISTINCT {_leading_int('reg_ans')} AS operator_id, year, quarter FROM counted_lines WHERE extra_fields IS NULL),
snap AS (SELECT q.year, q.quarter, f.file_id, row_number() OVER (PARTITION BY q.year, q.quarter ORDER BY f.published_at DESC, f.file_id DESC) AS n
         FROM (SELECT DISTINCT year, quarter FROM filed) q JOIN registry_keyed_files f
           ON f.key_header IS NOT NULL AND f.published_at < make_date(q.year, 3 * q.quarter - 2, 1) + INTERVAL 3 MONTH),
listed AS (SELECT file_id, {_strict_int('reg_key')} AS operator_id, arg_min(struct_pack(name := razao_social), line_no) AS first
           FROM registry_rows GROUP BY ALL),
gone AS (SELECT l.operator_id, s.year, s.quarter, l.first.name AS legal_name FROM snap s JOIN listed l USING (file_id)
         WHERE s.n = 1 AND l.operator_id IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM filed f WHERE f.operator_id = l.operator_id AND f.year = s.year AND f.quarter = s.quarter))
SELECT g.operator_id, g.year, g.quarter, any_value(g.legal_name) AS legal_name,
  max(f.year * 10 + f.quarter) // 10 AS last_year, max(f.year * 10 + f.quarter) % 10 AS last_quarter
FROM gone g LEFT JOIN filed f ON f.operator_id = g.operator_id AND f.year * 10 + f.quarter < g.year * 10 + g.quarter
GROUP BY g.operator_id, g.year, g.quarter"""

ACCOUNT_ROLLUP_CHECK = f"""WITH {COUNTED_LINES_CTE},
v AS (
  SELECT member_id, {_leading_int('reg_ans')} AS operator_id, account, {_parse_amount('vl_saldo_final')} AS amount
  FROM counted_lines WHERE extra_fields IS NULL
),
acc AS (
  SELECT member_id, operator_id, account, sum(amount) AS amount FROM v
  WHERE operator_id IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
),
parent AS (
  SELECT c.member_id, c.operator_id, c.account AS child, c.amount AS child_amount,
         arg_max(p.account, length(p.account)) AS account
  FROM acc c JOIN acc p ON p.member_id = c.member_id AND p.operator_id = c.operator_id
    AND length(p.account) < length(c.account) AND starts_with(c.account, p.account)
  GROUP BY ALL
),
kids AS (SELECT member_id, operator_id, account, sum(child_amount) AS children_amount, count(*) AS children
         FROM parent GROUP BY ALL)
SELECT a.member_id, a.operator_id, a.account, CAST(a.amount AS DECIMAL(28,2)) AS parent_amount,
  CAST(k.children_amount AS DECIMAL(28,2)) AS children_amount, k.children
FROM acc a JOIN kids k USING (member_id, operator_id, account)
WHERE a.amount <> k.children_amount"""

RESTATEMENT_CHANGES = f"""WITH v AS (
  SELECT member_id, archive_path, member_name,
    row_number() OVER (PARTITION BY archive_path, member_name ORDER BY published_at DESC, member_id DESC) AS v,
    count(*) OVER (PARTITION BY archive_path, member_name) AS n
  FROM ledger_members
),
pair AS (
  SELECT archive_path, member_name, max(CASE WHEN v = 1 THEN member_id END) AS new_member_id,
         max(CASE WHEN v = 2 THEN member_id END) AS old_member_id
  FROM v WHERE n >= 2 GROUP BY ALL
),
l AS (SELECT DISTINCT member_id, line_no, vl_saldo_final FROM ledger_lines),
nl AS (SELECT p.archive_path, p.member_name, l.line_no, l.vl_saldo_final AS raw FROM pair p JOIN l ON l.member_id = p.new_member_id),
ol AS (SELECT p.archive_path, p.member_name, l.line_no, l.vl_saldo_final AS raw FROM pair p JOIN l ON l.member_id = p.old_member_id),
j AS (
  SELECT coalesce(nl.archive_path, ol.archive_path) AS archive_path, coalesce(nl.member_name, ol.member_name) AS member_name,
    coalesce(nl.line_no, ol.line_no) AS line_no, nl.raw AS new_raw, ol.raw AS old_raw,
    nl.line_no IS NOT NULL AS in_new, ol.line_no IS NOT NULL AS in_old
  FROM nl FULL OUTER JOIN ol ON nl.archive_path = ol.archive_path AND nl.member_name = ol.member_name AND nl.line_no = ol.line_no
)
SELECT j.archive_path, j.member_name, j.line_no, p.old_member_id, p.new_member_id,
  {_parse_amount('old_raw')} AS old_amount, {_parse_amount('new_raw')} AS new_amount
FROM j JOIN pair p USING (archive_path, member_name)
WHERE NOT in_new OR NOT in_old OR {_trim_ws('new_raw')} IS DISTINCT FROM {_trim_ws('old_raw')}"""

MEMBER_HEADER_AUDIT = f"""WITH h AS (
  SELECT list_transform(header, lambda x: upper({_trim_ws('x')})) AS normalized_header FROM ledger_members WHERE header IS NOT NULL
),
g AS (SELECT normalized_header, count(*) AS members FROM h GROUP BY ALL),
c AS (SELECT ['DATA', 'REG_ANS', 'CD_CONTA_CONTABIL', 'DESCRICAO', 'VL_SALDO_INICIAL', 'VL_SALDO_FINAL'] AS canon)
SELECT normalized_header, members,
  list_filter(canon, lambda x: NOT list_contains(normalized_header, x)) AS missing,
  list_filter(normalized_header, lambda x: list_contains(canon, x))
    <> list_filter(canon, lambda x: list_contains(normalized_header, x)) AS reordered
FROM g, c"""

# ---------------------------------------------------------------------------
# Registry jobs

PREPARE_REGISTRY = f"WITH {REGISTRY_CTE} SELECT * FROM registry"

REGISTRY_KEY_ALIAS = f"""WITH {REGISTRY_FILES_CTE},
n AS (SELECT file_id, count(*) AS rows FROM registry_rows GROUP BY file_id)
SELECT f.file_id, f.file_name, f.key_header,
  CAST(CASE WHEN f.key_header IS NOT NULL THEN list_position(f.nh, f.key_header) END AS INTEGER) AS key_position,
  coalesce(n.rows, 0) AS rows
FROM registry_keyed_files f LEFT JOIN n USING (file_id)"""

VALIDATE_REGISTRY_CNPJ = f"""SELECT file_id, line_no, {_digits('cnpj')} AS cnpj_digits,
  ({_cnpj_failure('cnpj')}) IS NULL AS cnpj_valid FROM registry_rows"""

CLEAN_REGISTRY_STATES = f"SELECT file_id, line_no, {_clean_state('uf')} AS state FROM registry_rows"

DUPLICATE_REGISTRY_KEYS = f"""WITH k AS (SELECT *, {_strict_int('reg_key')} AS operator_id FROM registry_rows)
SELECT file_id, operator_id, count(*) AS lines, min(line_no) AS first_line_no,
  count(DISTINCT {{'n': razao_social, 'c': cnpj, 'u': uf}}) AS variants
FROM k WHERE operator_id IS NOT NULL GROUP BY file_id, operator_id HAVING count(*) >= 2"""

NAMESAKE_OPERATORS = f"""WITH {REGISTRY_CTE}
SELECT legal_name, state, list_sort(list_distinct(list(cnpj))) AS cnpjs, count(DISTINCT operator_id) AS operators
FROM registry WHERE legal_name IS NOT NULL GROUP BY legal_name, state
HAVING count(DISTINCT cnpj) >= 2"""

REGISTRY_LATEST_KNOWN = f"""WITH {REGISTRY_FILES_CTE},
snaps AS (SELECT file_id, published_at, row_number() OVER (ORDER BY published_at, file_id) AS s
          FROM registry_keyed_files WHERE key_header IS NOT NULL),
k AS (SELECT r.*, {_strict_int('r.reg_key')} AS operator_id, s.s FROM registry_rows r JOIN snaps s USING (file_id)),
red AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_id, operator_id ORDER BY line_no) AS rn
                       FROM k WHERE operator_id IS NOT NULL) WHERE rn = 1),
latest AS (SELECT *, row_number() OVER (PARTITION BY operator_id ORDER BY s DESC) AS rk FROM red)
SELECT operator_id, {_digits('cnpj')} AS cnpj, razao_social AS legal_name, modalidade AS modality, uf AS state,
  file_id, s = (SELECT max(s) FROM snaps) AS active
FROM latest WHERE rk = 1"""

# ---------------------------------------------------------------------------
# Enrichment and star jobs

ENRICH_AND_VALIDATE = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"

ENRICHMENT_QUALITY_COUNTS = f"""WITH {ENRICHED_CTE}
SELECT (SELECT count(*) FROM consolidated) AS consolidated,
  (SELECT count(*) FROM consolidated WHERE operator_id IS NULL) AS without_operator,
  count(*) AS processed, count_if(NOT matched) AS unmatched, count_if(invalid_reason IS NOT NULL) AS invalid_cnpj,
  count_if(amount_was_null) AS null_amount, count_if(amount = 0) AS zero_amount
FROM flagged"""

CNPJ_INVALID_REASONS = f"""WITH {ENRICHED_CTE}
SELECT invalid_reason AS reason, count(*) AS lines, CAST(sum(amount) AS DECIMAL(28,2)) AS total
FROM flagged WHERE invalid_reason IS NOT NULL GROUP BY invalid_reason"""

UNMATCHED_EXPENSE_OPERATORS = f"""WITH {ENRICHED_CTE}
SELECT operator_id, count(*) AS lines, count(DISTINCT (year, quarter)) AS periods,
  CAST(sum(amount) AS DECIMAL(28,2)) AS total,
  arg_max(year, year * 10 + quarter) AS last_year, arg_max(quarter, year * 10 + quarter) AS last_quarter
FROM flagged WHERE NOT matched GROUP BY operator_id"""

STANDARDIZE_NAMES = f"""WITH {ENRICHED_CTE},
s AS (SELECT cnpj, arg_min(legal_name, (-year, -quarter, member_id, line_no)) AS standard
      FROM enriched WHERE cnpj <> 'N/D' GROUP BY cnpj)
SELECT e.member_id, e.line_no, e.cnpj, coalesce(s.standard, e.legal_name) AS legal_name,
  coalesce(s.standard, e.legal_name) IS DISTINCT FROM e.legal_name AS renamed
FROM enriched e LEFT JOIN s USING (cnpj)"""

OPERATOR_QUARTER_TOTALS = f"""WITH {ENRICHED_CTE}
SELECT operator_id, year, quarter, any_value(period_label) AS period_label, count(*) AS lines,
  CAST(sum(amount) AS DECIMAL(28,2)) AS total,
  CAST(coalesce(sum(CASE WHEN amount < 0 THEN amount END), 0) AS DECIMAL(28,2)) AS negative_total
FROM enriched GROUP BY operator_id, year, quarter"""

OPERATOR_REPORT = f"""WITH {ENRICHED_CTE},
t AS (SELECT legal_name, state, cnpj, sum(amount) AS total FROM enriched GROUP BY ALL),
q AS (SELECT legal_name, state, year, quarter, sum(amount) AS q FROM enriched GROUP BY ALL),
s AS (SELECT legal_name, state, CAST(round(sum(q) * 100) AS HUGEINT) AS cents, count(*) AS n,
             stddev_samp(CAST(q AS DOUBLE)) AS sd FROM q GROUP BY ALL)
SELECT t.legal_name, t.state, t.cnpj, CAST(t.total AS DECIMAL(28,2)) AS total,
  CAST(sign(s.cents) * ((2 * abs(s.cents) + s.n) // (2 * s.n)) / 100 AS DECIMAL(28,2)) AS quarterly_mean,
  round(coalesce(s.sd, 0), 2) AS quarterly_stddev
FROM t JOIN s USING (legal_name, state)"""

BUILD_OPERATORS = f"WITH {STAR_CTE} SELECT * FROM operators"

ORPHAN_EXPENSES = f"""WITH {STAR_CTE}
SELECT member_id, line_no, operator_id FROM expenses
WHERE operator_id IS NOT NULL AND operator_id NOT IN (SELECT operator_id FROM operators)"""

# ---------------------------------------------------------------------------
# Analytics

PERIOD_BOUNDS = f"""WITH {STAR_CTE}
SELECT CAST(first_key // 10 AS INTEGER) AS first_year, CAST(first_key % 10 AS INTEGER) AS first_quarter,
       CAST(last_key // 10 AS INTEGER) AS last_year, CAST(last_key % 10 AS INTEGER) AS last_quarter FROM bounds"""

_ENDPOINTS = f"""{STAR_CTE},
ends AS (
  SELECT o.operator_id, o.legal_name,
    CAST(coalesce(sum(CASE WHEN p.year * 10 + p.quarter = b.first_key THEN p.total END), 0) AS DECIMAL(28,2)) AS first_amount,
    CAST(coalesce(sum(CASE WHEN p.year * 10 + p.quarter = b.last_key THEN p.total END), 0) AS DECIMAL(28,2)) AS last_amount,
    coalesce(sum(CASE WHEN p.year * 10 + p.quarter = b.last_key THEN p.amount_lines END), 0) AS last_lines
  FROM op_period p JOIN operators o USING (operator_id), bounds b
  GROUP BY o.operator_id, o.legal_name
),
growth AS (
  SELECT operator_id, legal_name, first_amount, last_amount,
    CAST(last_amount - first_amount AS DOUBLE) / CAST(first_amount AS DOUBLE) * 100 AS growth_pct, last_lines
  FROM ends WHERE first_amount > 0
)"""

ENDPOINT_SUMS = f"WITH {_ENDPOINTS} SELECT operator_id, legal_name, first_amount, last_amount FROM ends"

GROWTH_ALL_OPERATORS = f"""WITH {_ENDPOINTS}
SELECT operator_id, legal_name, first_amount, last_amount, growth_pct FROM growth"""

TOP_GROWTH = f"""WITH {_ENDPOINTS}
SELECT operator_id, legal_name, first_amount, last_amount, growth_pct FROM growth
ORDER BY growth_pct DESC, operator_id LIMIT 5"""

TOP_GROWTH_BOTH_ENDS = f"""WITH {_ENDPOINTS}
SELECT operator_id, legal_name, first_amount, last_amount, growth_pct FROM growth WHERE last_lines > 0
ORDER BY growth_pct DESC, operator_id LIMIT 5"""

_STATES = f"""{STAR_CTE},
states AS (
  SELECT o.state, CAST(sum(e.amount) AS DECIMAL(28,2)) AS total, count(DISTINCT e.operator_id) AS operators
  FROM expenses e JOIN operators o USING (operator_id) WHERE o.state IS NOT NULL GROUP BY o.state
)"""

EXPENSES_BY_STATE = f"""WITH {_STATES}
SELECT state, total, CAST(total AS DOUBLE) / operators AS mean_per_operator FROM states
ORDER BY total DESC, state LIMIT 5"""

STATE_TOTALS_ALL = f"""WITH {_STATES}
SELECT state, total, operators, CAST(total AS DOUBLE) / operators AS mean_per_operator FROM states"""

EXPENSES_BY_MODALITY = f"""WITH {STAR_CTE}
SELECT o.modality, CAST(sum(e.amount) AS DECIMAL(28,2)) AS total, count(DISTINCT e.operator_id) AS operators,
  CAST(sum(e.amount) AS DOUBLE) / count(DISTINCT e.operator_id) AS mean_per_operator
FROM expenses e JOIN operators o USING (operator_id) GROUP BY o.modality"""

STATE_QUARTER_TOTALS = f"""WITH {STAR_CTE}
SELECT o.state, e.year, e.quarter, CAST(sum(e.amount) AS DECIMAL(28,2)) AS total,
  count(DISTINCT e.operator_id) AS operators, count(*) AS lines
FROM expenses e JOIN operators o USING (operator_id) WHERE o.state IS NOT NULL GROUP BY ALL"""

CONSISTENTLY_ABOVE_MEAN = f"""WITH {STAR_CTE},
g AS (SELECT sum(amount) AS s, count(amount) AS n FROM expenses),
above AS (SELECT e.* FROM expenses e, g WHERE e.amount * g.n > g.s),
p AS (SELECT operator_id, count(DISTINCT (year, quarter)) AS periods_above FROM above GROUP BY operator_id)
SELECT p.operator_id, o.legal_name, o.state, p.periods_above
FROM p JOIN operators o USING (operator_id) WHERE p.periods_above >= 2
ORDER BY periods_above DESC, operator_id"""

OVERALL_STATISTICS = f"""WITH {STAR_CTE},
n AS (SELECT o.legal_name, CAST(sum(e.amount) AS DECIMAL(28,2)) AS total
      FROM expenses e JOIN operators o USING (operator_id) GROUP BY o.legal_name
      ORDER BY total DESC, legal_name LIMIT 5)
SELECT CAST(coalesce((SELECT sum(amount) FROM expenses), 0) AS DECIMAL(28,2)) AS total,
  coalesce((SELECT avg(CAST(amount AS DOUBLE)) FROM expenses), 0) AS mean,
  (SELECT coalesce(list({{'legal_name': legal_name, 'total': total}} ORDER BY total DESC, legal_name), [])
   FROM n) AS top_5"""

QUARTER_OVER_QUARTER_GROWTH = f"""WITH {STAR_CTE},
t AS (SELECT operator_id, year, quarter, coalesce(total, 0) AS total, year * 4 + quarter AS i FROM op_period)
SELECT c.operator_id, c.year, c.quarter, p.total AS previous_total, c.total,
  CASE WHEN p.total <> 0 THEN CAST(c.total - p.total AS DOUBLE) / CAST(p.total AS DOUBLE) * 100 END AS growth_pct
FROM t c JOIN t p ON p.operator_id = c.operator_id AND p.i = c.i - 1"""

TOP_SPENDERS_PER_QUARTER = f"""WITH {STAR_CTE},
t AS (SELECT p.year, p.quarter, p.operator_id, o.legal_name, coalesce(p.total, 0) AS total
      FROM op_period p JOIN operators o USING (operator_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY year, quarter ORDER BY total DESC, operator_id) AS rank FROM t)
SELECT year, quarter, CAST(rank AS INTEGER) AS rank, operator_id, legal_name, total FROM r WHERE rank <= 5"""

QUARTERLY_VOLATILITY_RANKING = f"""WITH {STAR_CTE},
s AS (SELECT operator_id, count(*) AS periods, avg(CAST(total AS DOUBLE)) AS mean,
             stddev_samp(CAST(total AS DOUBLE)) AS stddev FROM op_period GROUP BY operator_id HAVING count(*) >= 4)
SELECT s.operator_id, o.legal_name, s.periods, s.mean, s.stddev,
  CASE WHEN s.mean <> 0 THEN s.stddev / s.mean END AS cv
FROM s JOIN operators o USING (operator_id) ORDER BY cv DESC NULLS LAST, operator_id"""

FORECAST_OPERATOR_EXPENSES = f"""WITH {STAR_CTE},
last AS (SELECT max(year * 4 + quarter) AS t FROM expenses),
s AS (SELECT operator_id, count(*) AS periods,
             regr_slope(CAST(total AS DOUBLE), CAST(year * 4 + quarter AS DOUBLE)) AS slope,
             regr_intercept(CAST(total AS DOUBLE), CAST(year * 4 + quarter AS DOUBLE)) AS intercept
      FROM op_period GROUP BY operator_id HAVING count(*) >= 4)
SELECT operator_id, periods, slope, intercept + slope * (last.t + 1) AS predicted FROM s, last"""

# ---------------------------------------------------------------------------
# Lookups

LIST_OPERATORS = f"""WITH {STAR_CTE},
m AS (SELECT * FROM operators WHERE {_contains_like('legal_name', "''")})
SELECT coalesce((SELECT list({{'operator_id': operator_id, 'cnpj': cnpj, 'legal_name': legal_name,
    'modality': modality, 'state': state}} ORDER BY operator_id)
  FROM (SELECT * FROM m ORDER BY operator_id LIMIT 10 OFFSET 0)), []) AS data,
  (SELECT count(*) FROM m) AS total, CAST(1 AS INTEGER) AS page, CAST(10 AS INTEGER) AS "limit" """

UNANSWERED_LOOKUPS = f"""WITH {STAR_CTE},
c AS (SELECT DISTINCT call_id, cnpj FROM api_calls
      WHERE route IN ('/api/operadoras/{{cnpj}}', '/api/operadoras/{{cnpj}}/despesas') AND cnpj IS NOT NULL)
SELECT c.cnpj, count(*) AS calls,
  coalesce((SELECT list(operator_id ORDER BY operator_id) FROM operators o
            WHERE {_digits('c.cnpj')} <> '' AND o.cnpj = {_digits('c.cnpj')}), []) AS operator_ids
FROM c WHERE c.cnpj NOT IN (SELECT cnpj FROM operators WHERE cnpj IS NOT NULL) GROUP BY c.cnpj"""

SEARCH_OPERATORS = f"""WITH {STAR_CTE}
SELECT operator_id, legal_name FROM operators WHERE {_contains_like('legal_name', "''")}"""

OPERATOR_DETAIL_CALLS = f"""WITH {STAR_CTE},
c AS (SELECT DISTINCT call_id, cnpj FROM api_calls WHERE route = '/api/operadoras/{{cnpj}}')
SELECT c.call_id, o.operator_id, o.cnpj, o.legal_name, o.modality, o.state FROM c JOIN operators o USING (cnpj)"""

EXPENSE_HISTORY_CALLS = f"""WITH {STAR_CTE},
c AS (SELECT DISTINCT call_id, cnpj FROM api_calls WHERE route = '/api/operadoras/{{cnpj}}/despesas')
SELECT c.call_id, e.member_id, e.line_no, e.year, e.period_label, e.amount
FROM c JOIN operators o USING (cnpj) JOIN expenses e USING (operator_id)
ORDER BY c.call_id, e.year DESC, e.period_label DESC, e.member_id, e.line_no"""

_LIST_CALLS = f"""{STAR_CTE},
calls AS (
  SELECT DISTINCT call_id, coalesce(page, 1) AS page, coalesce(limit_n, 10) AS lim, coalesce(search, '') AS search
  FROM api_calls WHERE route = '/api/operadoras'
),
searches AS (SELECT DISTINCT search FROM calls),
matches AS (
  SELECT s.search, o.operator_id,
    row_number() OVER (PARTITION BY s.search ORDER BY o.operator_id) AS rn
  FROM searches s JOIN operators o ON {_contains_like('o.legal_name', 's.search')}
),
totals AS (SELECT s.search, count(m.operator_id) AS total FROM searches s LEFT JOIN matches m USING (search) GROUP BY s.search)"""

ANSWER_LIST_CALLS = f"""WITH {_LIST_CALLS}
SELECT c.call_id, c.page < 1 OR c.lim < 0 AS error,
  CASE WHEN NOT (c.page < 1 OR c.lim < 0) THEN coalesce((
    SELECT list(m.operator_id ORDER BY m.rn) FROM matches m
    WHERE m.search = c.search AND m.rn > (CAST(c.page AS BIGINT) - 1) * c.lim AND m.rn <= CAST(c.page AS BIGINT) * c.lim
  ), []) END AS operator_ids,
  CASE WHEN NOT (c.page < 1 OR c.lim < 0) THEN t.total END AS total
FROM calls c JOIN totals t USING (search)"""

SEARCH_MATCH_COUNTS = f"""WITH {_LIST_CALLS}
SELECT c.search, count(*) AS calls, any_value(t.total) AS matches
FROM calls c JOIN totals t USING (search) GROUP BY c.search"""

# ---------------------------------------------------------------------------
# Listings

_LINKS_CTE = """
raw_links AS (
  SELECT page_id, url AS page_url, fetched_at,
    regexp_extract_all(
      regexp_replace(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '(?is)<script\\b.*?</script\\s*>', '', 'g'),
      '(?is)<a\\s(?:[^>]*?\\s)?href\\s*=\\s*("[^"]*"|''[^'']*''|[^\\s>]+)', 1) AS hrefs
  FROM listing_pages
),
links AS (
  SELECT page_id, page_url, fetched_at, CAST(i AS INTEGER) AS position,
    replace(CASE WHEN left(hrefs[i], 1) IN ('"', '''') THEN hrefs[i][2:-2] ELSE hrefs[i] END, '&amp;', '&') AS href
  FROM raw_links, range(1, len(hrefs) + 1) AS r(i)
)"""

EXTRACT_LINKS = f"WITH {_LINKS_CTE} SELECT page_id, position, href, page_url || href AS url FROM links"

CLASSIFY_LINKS = f"""WITH {_LINKS_CTE}
SELECT page_id, position,
  contains(lower(href), 'demonstracoes') AND contains(lower(href), 'contabeis') AS is_dataset,
  regexp_matches(href, '^[0-9]{{4}}/?$') AS is_year,
  regexp_matches(lower(href), '[1-4]t') AS is_quarter,
  ends_with(lower(href), '.zip') AS is_zip,
  ends_with(lower(href), '.csv') AS is_csv
FROM links"""

_MANIFEST = f"""{_LINKS_CTE},
latest AS (SELECT page_id FROM (SELECT page_id, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS n
                                FROM listing_pages) WHERE n = 1),
cur AS (SELECT l.*, l.page_url || l.href AS url FROM links l WHERE page_id IN (SELECT page_id FROM latest)),
root AS (SELECT url FROM listing_pages WHERE page_id IN (SELECT page_id FROM latest) ORDER BY length(url), url LIMIT 1),
dataset AS (SELECT url FROM cur WHERE page_url = (SELECT url FROM root)
              AND contains(lower(href), 'demonstracoes') AND contains(lower(href), 'contabeis')
            ORDER BY position LIMIT 1),
years AS (SELECT url, CAST(regexp_extract(href, '([0-9]{{4}})', 1) AS INTEGER) AS year FROM cur
          WHERE page_url = (SELECT url FROM dataset) AND regexp_matches(href, '^[0-9]{{4}}/?$')),
arch AS (SELECT y.year, CAST(regexp_extract(lower(c.href), '([1-4])t', 1) AS INTEGER) AS quarter,
                regexp_replace(c.href, '/$', '') AS period_label, c.url, c.page_id, c.position
         FROM cur c JOIN years y ON c.page_url = y.url
         WHERE ends_with(lower(c.href), '.zip') AND regexp_matches(lower(c.href), '[1-4]t')),
manifest AS (SELECT year, quarter, period_label, url FROM (
  SELECT *, row_number() OVER (PARTITION BY year, quarter ORDER BY page_id, position) AS n FROM arch) WHERE n = 1)"""

DISCOVER_LEDGER_ARCHIVES = f"WITH {_MANIFEST} SELECT * FROM manifest"

ARCHIVES_TO_FETCH = f"""WITH {_MANIFEST},
{MEMBER_STATUS_CTE},
d AS (SELECT year, quarter, readable, EXISTS (SELECT 1 FROM ledger_recalls r WHERE r.archive_path = m.archive_path
        AND r.member_name = m.member_name AND r.recalled_at >= m.published_at) AS recalled
      FROM member_status m WHERE vrank = 1 AND (lower(member_name) LIKE '%.csv' OR lower(member_name) LIKE '%.txt')),
judged AS (SELECT a.*, CASE
    WHEN NOT EXISTS (SELECT 1 FROM d WHERE d.year = a.year AND d.quarter = a.quarter) THEN 'not loaded'
    WHEN EXISTS (SELECT 1 FROM d WHERE d.year = a.year AND d.quarter = a.quarter AND d.recalled) THEN 'recalled'
    WHEN EXISTS (SELECT 1 FROM d WHERE d.year = a.year AND d.quarter = a.quarter AND NOT d.readable) THEN 'unreadable'
  END AS reason FROM manifest a)
SELECT * FROM judged WHERE reason IS NOT NULL"""

LATEST_PERIODS = f"""WITH {_MANIFEST}
SELECT CAST(row_number() OVER (ORDER BY year DESC, quarter DESC) AS INTEGER) AS rank, year, quarter, period_label, url
FROM manifest ORDER BY year DESC, quarter DESC LIMIT 3"""

PICK_REGISTRY_LINK = f"""WITH {_LINKS_CTE},
page AS (SELECT page_id FROM listing_pages WHERE ends_with(url, 'operadoras_de_plano_de_saude_ativas/')
         ORDER BY fetched_at DESC, page_id DESC LIMIT 1),
l AS (SELECT * FROM links WHERE page_id IN (SELECT page_id FROM page)),
c AS (SELECT href, page_url || href AS url, 'csv' AS kind FROM l WHERE ends_with(lower(href), '.csv') ORDER BY href DESC LIMIT 1),
z AS (SELECT href, page_url || href AS url, 'zip' AS kind FROM l WHERE ends_with(lower(href), '.zip') ORDER BY position LIMIT 1)
SELECT * FROM c UNION ALL SELECT * FROM z WHERE NOT EXISTS (SELECT 1 FROM c)"""

# Every job with a fixed answer, by job name.
REFERENCE_SQL = {
    "consolidate_expenses": CONSOLIDATE_EXPENSES,
    "consolidate_latest_quarters": CONSOLIDATE_LATEST_QUARTERS,
    "nonzero_expense_lines": NONZERO_EXPENSE_LINES,
    "ingest_rejects": INGEST_REJECTS,
    "member_periods": MEMBER_PERIODS,
    "member_header_audit": MEMBER_HEADER_AUDIT,
    "parse_amounts": PARSE_AMOUNTS,
    "extract_operator_ids": EXTRACT_OPERATOR_IDS,
    "duplicate_ledger_lines": DUPLICATE_LEDGER_LINES,
    "amount_parse_failures": AMOUNT_PARSE_FAILURES,
    "description_filter_audit": DESCRIPTION_FILTER_AUDIT,
    "ledger_quality_counts": LEDGER_QUALITY_COUNTS,
    "restatement_changes": RESTATEMENT_CHANGES,
    "leaf_account_expenses": LEAF_ACCOUNT_EXPENSES,
    "account_rollup_check": ACCOUNT_ROLLUP_CHECK,
    "prepare_registry": PREPARE_REGISTRY,
    "registry_key_alias": REGISTRY_KEY_ALIAS,
    "validate_registry_cnpj": VALIDATE_REGISTRY_CNPJ,
    "clean_registry_states": CLEAN_REGISTRY_STATES,
    "duplicate_registry_keys": DUPLICATE_REGISTRY_KEYS,
    "namesake_operators": NAMESAKE_OPERATORS,
    "registry_latest_known": REGISTRY_LATEST_KNOWN,
    "enrich_and_validate": ENRICH_AND_VALIDATE,
    "enrichment_quality_counts": ENRICHMENT_QUALITY_COUNTS,
    "cnpj_invalid_reasons": CNPJ_INVALID_REASONS,
    "unmatched_expense_operators": UNMATCHED_EXPENSE_OPERATORS,
    "standardize_names": STANDARDIZE_NAMES,
    "operator_quarter_totals": OPERATOR_QUARTER_TOTALS,
    "operator_report": OPERATOR_REPORT,
    "build_operators": BUILD_OPERATORS,
    "orphan_expenses": ORPHAN_EXPENSES,
    "period_bounds": PERIOD_BOUNDS,
    "endpoint_sums": ENDPOINT_SUMS,
    "top_growth": TOP_GROWTH,
    "top_growth_both_ends": TOP_GROWTH_BOTH_ENDS,
    "growth_all_operators": GROWTH_ALL_OPERATORS,
    "expenses_by_state": EXPENSES_BY_STATE,
    "state_totals_all": STATE_TOTALS_ALL,
    "expenses_by_modality": EXPENSES_BY_MODALITY,
    "state_quarter_totals": STATE_QUARTER_TOTALS,
    "consistently_above_mean": CONSISTENTLY_ABOVE_MEAN,
    "overall_statistics": OVERALL_STATISTICS,
    "quarter_over_quarter_growth": QUARTER_OVER_QUARTER_GROWTH,
    "top_spenders_per_quarter": TOP_SPENDERS_PER_QUARTER,
    "quarterly_volatility_ranking": QUARTERLY_VOLATILITY_RANKING,
    "forecast_operator_expenses": FORECAST_OPERATOR_EXPENSES,
    "extract_links": EXTRACT_LINKS,
    "classify_links": CLASSIFY_LINKS,
    "discover_ledger_archives": DISCOVER_LEDGER_ARCHIVES,
    "latest_periods": LATEST_PERIODS,
    "pick_registry_link": PICK_REGISTRY_LINK,
    "quarter_movements": QUARTER_MOVEMENTS,
    "expenses_by_account": EXPENSES_BY_ACCOUNT,
    "unusual_amounts": UNUSUAL_AMOUNTS,
    "expense_total_revisions": EXPENSE_TOTAL_REVISIONS,
    "missing_filings": MISSING_FILINGS,
    "archives_to_fetch": ARCHIVES_TO_FETCH,
}
