"""Reference DuckDB SQL that the tests use to verify the grade queries.

Queries omit ``change_date`` where it depends on the job's wall-clock run time.
"""

_PAGES = """
SELECT page_id, fetched_at,
       CASE WHEN NOT json_valid(body) THEN NULL
            WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
            WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]') END
                AS items
FROM mark_pages
"""

EVENTS = f"""
SELECT page_id, fetched_at, event_pos::INTEGER AS event_pos, lower(e ->> 'uuid') AS mark_uuid,
       try_cast(e ->> 'dateAction' AS TIMESTAMP) AS dateaction,
       e ->> 'dataTypeChanged' AS datatypechanged, e ->> 'entityType' AS entitytype,
       e ->> 'actionType' AS actiontype, e ->> 'entityId' AS entityid,
       e ->> 'studentIin' AS studentiin, try_cast(e ->> 'eventDate' AS DATE) AS eventdate,
       try_cast(e ->> 'subjectId' AS BIGINT) AS subjectid, e ->> 'subjectTitle' AS subjecttitle,
       try_cast(e ->> 'createdAt' AS TIMESTAMP) AS createdat,
       try_cast(e ->> 'updatedAt' AS TIMESTAMP) AS updatedat,
       CASE WHEN datatypechanged = 'final_score' THEN 'year_score' ELSE 'mark' END AS score_key,
       e -> 'newValue' AS new_image, e -> 'oldValue' ->> score_key AS old_score,
       new_image ->> score_key AS new_score,
       row_number() OVER (ORDER BY fetched_at, page_id, event_pos) AS feed_no
FROM (SELECT page_id, fetched_at, unnest(items) AS e, generate_subscripts(items, 1) - 1 AS event_pos
      FROM ({_PAGES}))
WHERE json_type(e) = 'OBJECT'
"""

FIRST_DELIVERY = (
    "QUALIFY row_number() OVER (PARTITION BY mark_uuid ORDER BY feed_no) = 1"
)

TYPED_EVENTS = f"""
SELECT page_id, event_pos, mark_uuid, dateaction, datatypechanged, entitytype, actiontype, entityid,
       studentiin, eventdate, subjectid, subjecttitle, old_score AS old_mark, new_score AS new_mark,
       coalesce(list_contains(json_keys(new_image), score_key), false) AS has_new_mark
FROM ({EVENTS})
"""

_NOT_GRADED = "('unattestated', 'exemption', 'notstudy', 'not_certified')"

_PRICED = f"""
WITH eligible AS (
    SELECT *,
           CASE WHEN datatypechanged = 'student_mark_formatted_score' THEN 100
                WHEN datatypechanged IN ('student_mark_sor', 'student_mark_soch') THEN 200
                WHEN datatypechanged IN ('attestation_quarter', 'final_score') THEN 300 END
                    AS tariff,
           CASE WHEN new_score NOT IN {_NOT_GRADED} THEN new_score ELSE '0' END AS score_text,
           CASE entitytype WHEN 'student_mark' THEN new_image ->> 'markMax'
                           WHEN 'final_score' THEN new_image ->> 'recommended_year_score' END
                               AS top,
           CASE WHEN top NOT IN {_NOT_GRADED} THEN top END AS max_text
    FROM ({EVENTS})
    WHERE entitytype IN ('attestation', 'student_mark', 'final_score')
      AND actiontype IN ('created', 'updated', 'deleted') AND tariff IS NOT NULL
)
SELECT *,
       CASE WHEN score_text SIMILAR TO '[+-]?[0-9]+' THEN score_text::INTEGER END AS new_mark,
       CASE WHEN max_text SIMILAR TO '[+-]?[0-9]+' THEN max_text::INTEGER END AS markmax,
       CASE WHEN new_mark IS NULL OR (max_text IS NOT NULL AND markmax IS NULL) THEN 'BadScore'
            WHEN tariff = 200 AND actiontype != 'deleted' AND markmax = 0 THEN 'ZeroMaximum'
       END AS fault,
       actiontype != 'deleted' AND
           CASE tariff WHEN 100 THEN new_mark = 10 WHEN 300 THEN new_mark = 5
                ELSE new_mark * 100 >= markmax * 85 END AS earns,
       CASE WHEN earns THEN tariff WHEN actiontype = 'created' THEN 0 ELSE tariff END
           AS cashback_sum,
       (CASE WHEN earns OR actiontype = 'created' THEN 0 ELSE 1 END)::SMALLINT AS is_return,
       new_mark AS old_mark, 3::SMALLINT AS loyalty_status, 1::SMALLINT AS is_transaction
FROM eligible
"""

_VALID_EVENTS = (
    f"SELECT * FROM ({_PRICED}) WHERE fault IS NULL AND mark_uuid IS NOT NULL"
)
_PAID_EVENTS = f"{_VALID_EVENTS} {FIRST_DELIVERY}"

_PAYOUT_VALUES = """
    dateaction, eventdate, subjectid, subjecttitle, old_mark, new_mark, datatypechanged, entitytype,
    actiontype, entityid, studentiin, createdat, updatedat, cashback_sum, is_return, loyalty_status,
    is_transaction, markmax"""

PAYOUTS = f"SELECT mark_uuid, {_PAYOUT_VALUES} FROM ({_PAID_EVENTS})"

PAYOUTS_BY_CURSOR = f"""
WITH valid AS MATERIALIZED ({_VALID_EVENTS}),
first_run AS (SELECT * FROM valid WHERE fetched_at < '2025-10-01' {FIRST_DELIVERY})
SELECT mark_uuid, {_PAYOUT_VALUES}, 1 AS run_no FROM first_run
UNION ALL
SELECT mark_uuid, {_PAYOUT_VALUES}, 2 FROM valid
WHERE coalesce(mark_uuid > (SELECT max(mark_uuid) FROM first_run), true) {FIRST_DELIVERY}
"""

PAYOUTS_IN_RANGE = f"""
SELECT mark_uuid, TIMESTAMP '2025-10-17 05:00:00' AS change_date, {_PAYOUT_VALUES} FROM ({_VALID_EVENTS})
WHERE dateaction BETWEEN '2025-10-15' AND '2025-10-17 05:00:00' {FIRST_DELIVERY}
"""

PAYOUTS_OF_CUSTOMERS = f"""
SELECT mark_uuid, {_PAYOUT_VALUES} FROM ({_VALID_EVENTS})
WHERE dateaction >= '2025-09-01' AND studentiin IN (SELECT iin FROM app_customers) {FIRST_DELIVERY}
"""

DEAD_LETTERS = f"""
SELECT page_id, event_pos, coalesce(fault, 'IntegrityError') AS error_message, mark_uuid,
       studentiin,
       datatypechanged, actiontype
FROM ({_PRICED})
QUALIFY fault IS NOT NULL OR mark_uuid IS NULL
     OR row_number() OVER (PARTITION BY mark_uuid, fault ORDER BY feed_no) > 1
"""

_CHANGES = f"""
SELECT * FROM ({EVENTS})
WHERE mark_uuid || entitytype || entityid IS NOT NULL AND dateaction IS NOT NULL
  AND actiontype IN ('created', 'updated', 'deleted') {FIRST_DELIVERY}
"""

CURRENT_GRADES = f"""
SELECT entitytype, entityid, mark_uuid, dateaction, datatypechanged, studentiin, subjectid,
       new_score AS score
FROM ({_CHANGES})
QUALIFY row_number() OVER (PARTITION BY entitytype, entityid
                           ORDER BY dateaction DESC, mark_uuid DESC) = 1 AND actiontype != 'deleted'
"""

CHAIN_BREAKS = f"""
WITH chained AS (
    SELECT *, lag(mark_uuid) OVER grade AS previous_uuid, lag(new_score) OVER grade
           AS previous_score,
           lag(actiontype) OVER grade AS previous_action
    FROM ({_CHANGES})
    WINDOW grade AS (PARTITION BY entitytype, entityid ORDER BY dateaction, mark_uuid)
)
SELECT mark_uuid, entitytype, entityid,
       CASE WHEN previous_uuid IS NULL THEN 'no_predecessor'
            WHEN previous_action = 'deleted' THEN 'after_delete'
            WHEN old_score IS DISTINCT FROM previous_score THEN 'score_mismatch' END AS problem,
       previous_uuid, old_score, previous_score
FROM chained WHERE actiontype != 'created' AND problem IS NOT NULL
"""

FEED_HEALTH = f"""
WITH events AS (
    SELECT *, mark_uuid IS NOT NULL AND feed_no > min(feed_no) OVER (PARTITION BY mark_uuid)
           AS again
    FROM ({EVENTS})
)
SELECT p.fetched_at::DATE AS fetch_date, count(DISTINCT page_id) AS page_count,
       count(*) FILTER (NOT readable) AS unreadable_pages,
       count(*) FILTER (readable AND event_pos IS NULL) AS empty_pages,
       count(event_pos) AS event_count, count(event_pos) - count(mark_uuid) AS no_uuid,
       count(*) FILTER (again) AS redelivered, count(event_pos) - count(dateaction) AS no_time,
       count(*) FILTER (dateaction < p.fetched_at::DATE - 2) AS late
FROM (SELECT page_id, fetched_at, items IS NOT NULL AS readable FROM ({_PAGES})) p
LEFT JOIN events USING (page_id) GROUP BY 1
"""

TOP_STUDENTS = f"""
WITH grades AS (
    SELECT * FROM ({EVENTS})
    WHERE datatypechanged = 'student_mark_formatted_score' AND actiontype = 'created'
      AND mark_uuid || studentiin || subjectid IS NOT NULL AND new_score SIMILAR TO '[+-]?[0-9]+'
    {FIRST_DELIVERY}
), students AS (
    SELECT subjectid, studentiin, count(*) AS grades, sum(new_score::BIGINT) / count(*)
           AS mean_mark,
           count(*) FILTER (new_score::BIGINT = 10) AS tens
    FROM grades GROUP BY ALL HAVING count(*) >= 3
)
SELECT subjectid,
       row_number() OVER (PARTITION BY subjectid ORDER BY mean_mark DESC, grades DESC, studentiin)
           AS place,
       studentiin, grades, mean_mark, tens
FROM students QUALIFY place <= 10
"""

STUDENT_BALANCES = f"""
SELECT *, sum(paid - clawed_back) OVER (PARTITION BY studentiin ORDER BY month_start)::BIGINT
       AS balance
FROM (
    SELECT studentiin, date_trunc('month', dateaction)::DATE AS month_start, count(*) AS changes,
           sum(cashback_sum * (1 - is_return))::BIGINT AS paid,
           sum(cashback_sum * is_return)::BIGINT AS clawed_back
    FROM ({_PAID_EVENTS}) WHERE studentiin IS NOT NULL AND dateaction IS NOT NULL GROUP BY ALL
)
"""

MISPAID_GRADES = f"""
SELECT *, net_paid - deserved AS overpaid FROM (
    SELECT entitytype, entityid, last(studentiin ORDER BY dateaction, mark_uuid) AS studentiin,
           count(*) AS changes, sum(cashback_sum * (1 - 2 * is_return))::BIGINT AS net_paid,
           last(cashback_sum * (1 - is_return) ORDER BY dateaction, mark_uuid)::BIGINT AS deserved
    FROM ({_PAID_EVENTS}) WHERE entityid IS NOT NULL AND dateaction IS NOT NULL GROUP BY ALL
) WHERE net_paid != deserved
"""

PAYOUT_CORRECTIONS = f"""
SELECT *, due - paid AS correction FROM (
    SELECT mark_uuid, entitytype, entityid, studentiin, cashback_sum * (1 - 2 * is_return) AS paid,
           worth - lag(worth, 1, 0) OVER (PARTITION BY entitytype, entityid
                                          ORDER BY dateaction, mark_uuid) AS due
    FROM (SELECT *, cashback_sum * (1 - is_return) AS worth FROM ({_PAID_EVENTS}))
    WHERE entityid IS NOT NULL AND dateaction IS NOT NULL
) WHERE due != paid
"""

CURSOR_GAPS = f"""
SELECT mark_uuid, fetched_at::DATE AS fetch_date,
       max(mark_uuid) OVER (ORDER BY fetch_date GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS cursor_uuid,
       studentiin, cashback_sum, is_return
FROM ({_PAID_EVENTS}) QUALIFY mark_uuid < cursor_uuid
"""
