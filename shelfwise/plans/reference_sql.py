"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is an independent statement of one result over the raw tables,
registered as views under their own names; tests run it in DuckDB and compare
it with the Spark job. Splitting follows the JVM rule the jobs use: trailing
empty fields are dropped before counting.
"""

# Census lines: split, trim U+0000..U+0020, validate; shared by several statements.
_CENSUS_PARSED = r"""
WITH s AS (
  SELECT line_id, file_name, line,
         list_transform(
           CASE WHEN line = '' THEN [''] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END,
           lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f
  FROM census_lines
), v AS (
  SELECT *,
    CASE WHEN regexp_full_match(line, '[\x00-\x20]*') THEN 'blank'
         WHEN len(f) <> 15 THEN 'field_count'
         WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+(\.[0-9]+)?')
               AND regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?')
               AND regexp_full_match(f[5], '[+-]?[0-9]+(\.[0-9]+)?')
               AND regexp_full_match(f[11], '[+-]?[0-9]+(\.[0-9]+)?')
               AND regexp_full_match(f[12], '[+-]?[0-9]+(\.[0-9]+)?')
               AND regexp_full_match(f[13], '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'bad_number'
    END AS reason
  FROM s
)
"""

CENSUS_RECORDS_SQL = _CENSUS_PARSED + r"""
SELECT line_id, CAST(f[1] AS DOUBLE) AS age, f[2] AS workclass, CAST(f[3] AS DOUBLE) AS fnlwgt,
       f[4] AS education, CAST(f[5] AS DOUBLE) AS education_num, f[6] AS marital_status,
       f[7] AS occupation, f[8] AS relationship, f[9] AS race, f[10] AS sex,
       CAST(f[11] AS DOUBLE) AS capital_gain, CAST(f[12] AS DOUBLE) AS capital_loss,
       CAST(f[13] AS DOUBLE) AS hours_per_week, f[14] AS native_country, f[15] AS income
FROM v WHERE reason IS NULL
"""

CENSUS_QUARANTINE_SQL = _CENSUS_PARSED + r"""
SELECT line_id, file_name, reason FROM v WHERE reason IS NOT NULL
"""

CENSUS_CLASS_COUNTS_SQL = _CENSUS_PARSED + r"""
SELECT CASE WHEN f[15] = '<=50K' THEN 1.0 ELSE 0.0 END AS label, count(*) AS n
FROM v WHERE reason IS NULL GROUP BY 1
"""

# Whole income job: hold-out accuracy of NB on the key-hash split, D = 14.
CENSUS_INCOME_NB_SQL = _CENSUS_PARSED + r"""
, enc AS (
  SELECT line_id,
    CASE WHEN f[15] = '<=50K' THEN 1.0 ELSE 0.0 END AS label,
    [CAST(f[1] AS DOUBLE),
     coalesce(list_position(['Private','Self-emp-not-inc','Self-emp-inc','Federal-gov','Local-gov','State-gov','Without-pay','Never-worked'], f[2]), 0),
     CAST(f[3] AS DOUBLE),
     coalesce(list_position(['Bachelors','Some-college','11th','HS-grad','Prof-school','Assoc-acdm','Assoc-voc','9th','7th-8th','12th','Masters','1st-4th','10th','Doctorate','5th-6th','Preschool'], f[4]), 0),
     CAST(f[5] AS DOUBLE),
     coalesce(list_position(['Married-civ-spouse','Divorced','Never-married','Separated','Widowed','Married-spouse-absent','Married-AF-spouse'], f[6]), 0),
     coalesce(list_position(['Tech-support','Craft-repair','Other-service','Sales','Exec-managerial','Prof-specialty','Handlers-cleaners','Machine-op-inspct','Adm-clerical','Farming-fishing','Transport-moving','Priv-house-serv','Protective-serv','Armed-Forces'], f[7]), 0),
     coalesce(list_position(['Wife','Own-child','Husband','Not-in-family','Other-relative','Unmarried'], f[8]), 0),
     coalesce(list_position(['White','Asian-Pac-Islander','Amer-Indian-Eskimo','Other','Black'], f[9]), 0),
     coalesce(list_position(['Female','Male'], f[10]), 0),
     CAST(f[11] AS DOUBLE), CAST(f[12] AS DOUBLE), CAST(f[13] AS DOUBLE),
     coalesce(list_position(['United-States','Cambodia','England','Puerto-Rico','Canada','Germany','Outlying-US(Guam-USVI-etc)','India','Japan','Greece','South','China','Cuba','Iran','Honduras','Philippines','Italy','Poland','Jamaica','Vietnam','Mexico','Portugal','Ireland','France','Dominican-Republic','Laos','Ecuador','Taiwan','Haiti','Columbia','Hungary','Guatemala','Nicaragua','Scotland','Thailand','Yugoslavia','El-Salvador','Trinadad&Tobago','Peru','Hong','Holand-Netherlands'], f[14]), 0)
    ]::DOUBLE[] AS x,
    (CAST(('0x' || substr(md5('11:' || CAST(line_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000) < 6000 AS is_train
  FROM v WHERE reason IS NULL
), feats AS (
  SELECT line_id, label, is_train, j, x[j] AS xv FROM enc, range(1, 15) t(j)
), cls AS (
  SELECT label, count(*) AS n_c FROM enc WHERE is_train GROUP BY label
), sums AS (
  SELECT label, j, sum(xv) AS s FROM feats WHERE is_train GROUP BY label, j
), tot AS (
  SELECT label, sum(s) AS S_c FROM sums GROUP BY label
), params AS (
  SELECT s.label, s.j,
         ln((c.n_c + 1.0) / ((SELECT sum(n_c) FROM cls) + (SELECT count(*) FROM cls))) AS lp,
         ln((s.s + 1.0) / (t.S_c + 14.0)) AS lt
  FROM sums s JOIN cls c USING (label) JOIN tot t USING (label)
), scores AS (
  SELECT f.line_id, f.label AS y, p.label AS c, max(p.lp) + sum(f.xv * p.lt) AS score
  FROM feats f JOIN params p ON f.j = p.j
  WHERE NOT f.is_train GROUP BY f.line_id, f.label, p.label
), pred AS (
  SELECT line_id, y, first(c ORDER BY score DESC, c ASC) AS prediction FROM scores GROUP BY line_id, y
)
SELECT (SELECT count(*) FROM enc WHERE is_train) AS n_train,
       (SELECT count(*) FROM enc WHERE NOT is_train) AS n_test,
       (SELECT count(*) FROM pred WHERE prediction = y) AS n_correct,
       (SELECT count(*) FROM pred WHERE prediction = y) * 1.0
         / nullif((SELECT count(*) FROM enc WHERE NOT is_train), 0) AS accuracy
"""

_ITEMS_PARSED = r"""
WITH s AS (
  SELECT line_id, loaded_at, file_name, line,
         CASE WHEN line = '' THEN [''] ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
  FROM book_lines
)
"""

ITEM_RECORDS_SQL = _ITEMS_PARSED + r"""
SELECT line_id, loaded_at, f[1] AS gid, f[5] AS title, f[6] AS author, f[19] AS tags,
       f[31] AS fee_flag, f[26] AS updated_text
FROM s
WHERE NOT regexp_full_match(line, '[\x00-\x20]*') AND len(f) >= 31
  AND f[1] <> '' AND f[5] <> '' AND f[19] <> ''
"""

ITEM_FIELD_PROFILE_SQL = _ITEMS_PARSED + r"""
SELECT CAST(len(f) AS INTEGER) AS n_fields, count(*) AS n_lines, count(DISTINCT file_name) AS n_files
FROM s GROUP BY 1
"""

CHAPTER_REDELIVERY_SQL = r"""
SELECT min(line_id) AS line_id, min(arrived_at) AS first_arrived_at, count(*) AS copies
FROM chapter_lines WHERE line <> '' GROUP BY line
"""

_CORPUS_PARSED = r"""
WITH s AS (
  SELECT line_id, CASE WHEN line = '' THEN [''] ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
  FROM corpus_lines
), c AS (
  SELECT line_id, f[1] AS gid, f[2] AS fee_flag, f[3] AS category, f[4] AS token_text,
         CASE WHEN f[4] = '' THEN [''] ELSE string_split(regexp_replace(f[4], '(\{\])+$', ''), '{]') END AS tokens
  FROM s WHERE len(f) >= 4
)
"""

WORD_CORPUS_SQL = _CORPUS_PARSED + r"""
SELECT line_id, gid, fee_flag, category, tokens FROM c
"""

WORD_CATEGORY_COUNTS_SQL = _CORPUS_PARSED + r"""
, occ AS (SELECT line_id, category, unnest(tokens) AS word FROM c)
SELECT word, category, count(*) AS n FROM occ WHERE length(word) >= 2 GROUP BY word, category
"""

TRAINABLE_ROWS_SQL = _CORPUS_PARSED + r"""
SELECT line_id, gid, category, replace(token_text, '{]', ' ') AS sentence
FROM c WHERE fee_flag = '1' AND category <> ''
"""

LABEL_DICTIONARY_SQL = _CORPUS_PARSED + r"""
SELECT category, CAST(row_number() OVER (ORDER BY category COLLATE "C") - 1 AS INTEGER) AS label
FROM (SELECT DISTINCT category FROM c WHERE fee_flag = '1' AND category <> '')
"""

CATEGORY_LABEL_LOOKUP_SQL = _CORPUS_PARSED + r"""
, d AS (
  SELECT category, CAST(row_number() OVER (ORDER BY category COLLATE "C") - 1 AS INTEGER) AS label
  FROM (SELECT DISTINCT category FROM c WHERE fee_flag = '1' AND category <> '')
)
SELECT c.line_id, c.category, CAST(coalesce(d.label, 9999) AS INTEGER) AS label
FROM c LEFT JOIN d ON c.category = d.category
"""

KEY_HASH_SPLIT_SQL = r"""
WITH s AS (SELECT line_id, trim(line, ' ') AS t FROM svm_lines),
i AS (SELECT line_id, t, string_split(t, ' ') AS items FROM s WHERE t <> ''),
v AS (
  SELECT line_id, items FROM i
  WHERE regexp_full_match(items[1], '[+-]?[0-9]+(\.[0-9]+)?')
    AND (len(items) = 1 OR list_bool_and(list_transform(items[2:], lambda x:
          regexp_full_match(x, '[0-9]+:[+-]?[0-9]+(\.[0-9]+)?')
          AND coalesce(TRY_CAST(split_part(x, ':', 1) AS INTEGER) >= 1, false))))
    AND (len(items) < 3 OR list_bool_and(list_transform(range(2, len(items)), lambda k:
          coalesce(TRY_CAST(split_part(items[k + 1], ':', 1) AS BIGINT)
                   > TRY_CAST(split_part(items[k], ':', 1) AS BIGINT), false))))
)
SELECT line_id,
       (CAST(('0x' || substr(md5('11:' || CAST(line_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000) < 6000 AS is_train
FROM v
"""
