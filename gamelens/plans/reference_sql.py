"""Reference SQL, for DuckDB, stating what the batch queries return.

Each statement runs over the tables registered as views under their names
(``raw_events``, ``player_accounts``, ``country_codes``) and is compared with
the Spark query of the same name in the tests. Times are returned as naive
UTC timestamps and revenue as ``DECIMAL(18,2)``.

The shared prefix ``DECODED_EVENTS`` states the payload rules once: a payload
is usable when it is valid UTF-8, one JSON document, an object, and repeats
no key in the object or in its post-match objects; typed fields take only the
JSON type they are meant to have.
"""

# Field decoders over a JSON document ``doc``; {k} is a JSON path.
_STR = "CASE WHEN json_type(doc, '{k}') = 'VARCHAR' THEN doc->>'{k}' END"
_INT = "CASE WHEN json_type(doc, '{k}') IN ('BIGINT', 'UBIGINT') THEN CAST(doc->>'{k}' AS BIGINT) END"
_ID = ("CASE WHEN json_type(doc, '{k}') = 'VARCHAR' THEN doc->>'{k}' "
       "WHEN json_type(doc, '{k}') IN ('BIGINT', 'UBIGINT') THEN CAST(CAST(doc->>'{k}' AS BIGINT) AS VARCHAR) END")
_NUM = "json_type(doc, '{k}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"


def _f(template: str, key: str) -> str:
    return "(" + template.format(k=f'$."{key}"') + ")"


def _keys_distinct(path: str) -> str:
    return (f"(json_type(doc, '{path}') IS DISTINCT FROM 'OBJECT' OR "
            f"len(json_keys(doc, '{path}')) = len(list_distinct(json_keys(doc, '{path}'))))")


DECODED_EVENTS = f"""
WITH src AS (
    SELECT msg_offset, log_partition, broker_ts, try(decode(value)) AS txt FROM raw_events
), parsed AS (
    SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN txt::JSON END AS raw_doc FROM src
), checked AS (
    SELECT *, CASE WHEN raw_doc IS NULL THEN NULL
                   WHEN json_type(raw_doc) = 'OBJECT'
                        AND len(json_keys(raw_doc)) <> len(list_distinct(json_keys(raw_doc))) THEN NULL
                   ELSE raw_doc END AS doc0 FROM parsed
), docs AS (
    SELECT *, CASE WHEN doc0 IS NOT NULL AND NOT ({_keys_distinct('$."user-a-postmatch-info"').replace('doc', 'doc0')}
                         AND {_keys_distinct('$."user-b-postmatch-info"').replace('doc', 'doc0')}) THEN NULL
                   ELSE doc0 END AS any_doc FROM checked
), objs AS (
    SELECT *, CASE WHEN json_type(any_doc) = 'OBJECT' THEN any_doc END AS doc FROM docs
), decoded AS (
    SELECT msg_offset, log_partition, broker_ts, doc,
        CASE WHEN any_doc IS NULL THEN 'malformed_json'
             WHEN doc IS NULL THEN 'not_an_object'
             WHEN coalesce(json_type(doc, '$."user-a-postmatch-info"') <> 'OBJECT', false)
               OR coalesce(json_type(doc, '$."user-b-postmatch-info"') <> 'OBJECT', false) THEN 'bad_postmatch_info'
             WHEN json_type(doc, '$.country') IN ('ARRAY', 'OBJECT') THEN 'bad_country'
        END AS reject_reason,
        {_f(_STR, 'event-type')} AS event_type,
        CASE WHEN {_f(_INT, 'time')} BETWEEN 0 AND 253402300799 THEN {_f(_INT, 'time')} END AS time,
        {_f(_ID, 'user-id')} AS user_id,
        {_f(_STR, 'country')} AS country,
        {_f(_STR, 'platform')} AS platform,
        CASE WHEN {_f(_NUM, 'purchase_value')} THEN CAST(doc->>'$.purchase_value' AS DOUBLE) END AS purchase_value,
        CASE WHEN {_f(_NUM, 'purchase_value')} THEN TRY_CAST(round(CASE
             WHEN (doc->>'$.purchase_value') SIMILAR TO '.*[eE].*'
             THEN TRY_CAST(doc->>'$.purchase_value' AS DECIMAL(38, 18))
             ELSE TRY_CAST(regexp_extract(doc->>'$.purchase_value', '^(-?[0-9]+([.][0-9]{{0,18}})?)', 1)
                           AS DECIMAL(38, 18)) END, 2) AS DECIMAL(18, 2)) END AS amount,
        {_f(_STR, 'product-id')} AS product_id,
        {_f(_ID, 'user-a')} AS user_a,
        {_f(_ID, 'user-b')} AS user_b
    FROM objs
), events AS (
    SELECT *, make_timestamp(time * 1000000) AS event_time,
           CAST(make_timestamp(time * 1000000) AS DATE) AS event_date,
           make_timestamp((time - time % 60) * 1000000) AS minute_start
    FROM decoded
), forwarded AS (
    SELECT * FROM events WHERE reject_reason IS NULL
), country_names(code, name) AS (
    VALUES ('US', 'United States'), ('PT', 'Portugal'), ('GB', 'United Kingdom'), ('BR', 'Brazil'),
           ('FR', 'France'), ('DE', 'Germany'), ('IT', 'Italy'), ('ES', 'Spain')
), cleaned AS (
    SELECT f.* REPLACE (coalesce(n.name, f.country) AS country)
    FROM forwarded f LEFT JOIN country_names n ON f.country = n.code
)
"""


def _windowed_purchases(width: int, by_country: bool, source: str) -> str:
    key = ", country" if by_country else ""
    agg = ("TRY_CAST(sum(amount) AS DECIMAL(18, 2)) AS country_revenue" if by_country else
           "count(*) AS total_purchases, TRY_CAST(sum(amount) AS DECIMAL(18, 2)) AS total_revenue")
    return f"""
SELECT make_timestamp((time - time % {width}) * 1000000) AS window_start,
       make_timestamp((time - time % {width} + {width}) * 1000000) AS window_end{key}, {agg}
FROM {source} WHERE event_type = 'in-app-purchase' AND time IS NOT NULL
GROUP BY ALL"""


DAILY_DISTINCT_USERS = DECODED_EVENTS + """
SELECT event_date, country, platform, count(DISTINCT user_id) AS distinct_users
FROM events WHERE event_type = 'init' GROUP BY ALL"""

ORDERED_DAILY_REPORT = DAILY_DISTINCT_USERS + """
ORDER BY event_date ASC NULLS FIRST, country ASC NULLS FIRST, platform ASC NULLS FIRST"""

ATTRIBUTION = DECODED_EVENTS + """
, targets AS (
    SELECT msg_offset, event_type, CASE WHEN event_type = 'in-app-purchase' THEN user_id ELSE user_a END AS player_id,
           time, country AS own_country, amount
    FROM {source} WHERE event_type IN ('in-app-purchase', 'match') AND time IS NOT NULL
), launches AS (
    SELECT user_id, time AS launch_time, country FROM {source}
    WHERE event_type = 'init' AND time IS NOT NULL AND user_id IS NOT NULL
), attributed AS (
    SELECT t.*,
        coalesce(t.own_country, (SELECT l.country FROM launches l
                                 WHERE l.user_id = t.player_id AND l.launch_time <= t.time AND l.country IS NOT NULL
                                 ORDER BY l.launch_time DESC, l.country DESC LIMIT 1)) AS country,
        EXISTS (SELECT 1 FROM launches l WHERE l.user_id = t.player_id AND l.launch_time <= t.time) AS has_launch
    FROM targets t
)
"""

REFERENCE_SQL: dict[str, str] = {
    "parse_all_events": DECODED_EVENTS + """
SELECT msg_offset, event_type, time, user_id, country, platform, purchase_value, product_id FROM events""",
    "parse_init_events": DECODED_EVENTS + """
SELECT msg_offset, event_type, time, user_id, country, platform FROM events""",
    "filter_event_type": DECODED_EVENTS + """
SELECT msg_offset, event_type FROM events WHERE event_type IN ('init', 'in-app-purchase', 'match')""",
    "event_time": DECODED_EVENTS + "SELECT msg_offset, event_time FROM events",
    "event_date": DECODED_EVENTS + "SELECT msg_offset, event_date FROM events",
    "tumbling_window": DECODED_EVENTS + """
SELECT msg_offset, minute_start AS window_start, minute_start + INTERVAL 60 SECOND AS window_end
FROM events WHERE time IS NOT NULL""",
    "quarantine_bad_events": DECODED_EVENTS + """
SELECT msg_offset, reject_reason FROM events WHERE reject_reason IS NOT NULL""",
    "quarantine_summary": DECODED_EVENTS + """
SELECT reject_reason, count(*) AS messages FROM events WHERE reject_reason IS NOT NULL GROUP BY ALL""",
    "map_country_name": DECODED_EVENTS + """
SELECT e.msg_offset, e.country AS country_code, coalesce(n.name, e.country) AS country
FROM events e LEFT JOIN country_names n ON e.country = n.code WHERE e.country IS NOT NULL""",
    "map_country_name_lookup": DECODED_EVENTS + """
SELECT e.msg_offset, e.country AS country_code, coalesce(c.country_name, e.country) AS country
FROM events e LEFT JOIN (SELECT code, min(country_name) AS country_name FROM country_codes GROUP BY code) c
  ON e.country = c.code WHERE e.country IS NOT NULL""",
    "daily_distinct_users": DAILY_DISTINCT_USERS,
    "ordered_daily_report": ORDERED_DAILY_REPORT,
    "daily_report_head": ORDERED_DAILY_REPORT + "\nLIMIT 50",
    "purchases_per_minute": DECODED_EVENTS + _windowed_purchases(60, False, "forwarded"),
    "purchases_per_hour": DECODED_EVENTS + _windowed_purchases(3600, False, "forwarded"),
    "revenue_by_country": DECODED_EVENTS + _windowed_purchases(60, True, "cleaned"),
    "revenue_by_country_per_day": DECODED_EVENTS + _windowed_purchases(86400, True, "cleaned"),
    "revenue_by_country_lookup": DECODED_EVENTS + """
, named AS (
    SELECT f.* REPLACE (coalesce(c.country_name, f.country) AS country)
    FROM forwarded f LEFT JOIN (SELECT code, min(country_name) AS country_name FROM country_codes GROUP BY code) c
      ON f.country = c.code
)""" + _windowed_purchases(60, True, "named"),
    "distinct_users_per_minute_exact": DECODED_EVENTS + """
SELECT minute_start AS window_start, minute_start + INTERVAL 60 SECOND AS window_end,
       count(DISTINCT user_id) AS distinct_users
FROM forwarded WHERE time IS NOT NULL GROUP BY ALL""",
    "matches_by_country": DECODED_EVENTS + """
SELECT minute_start AS window_start, minute_start + INTERVAL 60 SECOND AS window_end, country,
       count(*) AS total_matches
FROM cleaned WHERE event_type = 'match' AND time IS NOT NULL GROUP BY ALL""",
    "distinct_players_per_minute_all_roles": DECODED_EVENTS + """
, ids AS (
    SELECT minute_start, user_id AS player_id FROM forwarded WHERE time IS NOT NULL
    UNION ALL SELECT minute_start, user_a FROM forwarded WHERE time IS NOT NULL AND event_type = 'match'
    UNION ALL SELECT minute_start, user_b FROM forwarded WHERE time IS NOT NULL AND event_type = 'match'
)
SELECT minute_start AS window_start, minute_start + INTERVAL 60 SECOND AS window_end,
       count(DISTINCT player_id) AS distinct_players
FROM ids GROUP BY ALL""",
    "late_arrivals_per_minute": DECODED_EVENTS + """
, timed AS (
    SELECT *, epoch_us(broker_ts) AS broker_us FROM forwarded WHERE time IS NOT NULL
)
SELECT make_timestamp(broker_us - broker_us % 60000000) AS window_start,
       make_timestamp(broker_us - broker_us % 60000000 + 60000000) AS window_end,
       count(*) AS events,
       count(*) FILTER (WHERE broker_us > (time + 60) * 1000000) AS late_events,
       max(broker_us // 1000000 - time) AS max_delay_seconds
FROM timed GROUP BY ALL""",
    "current_player_accounts": """
SELECT player_id, arg_max_null(change_id, (valid_from, updated_at, change_id)) AS change_id,
       timezone('UTC', max(valid_from)) AS valid_from,
       timezone('UTC', arg_max_null(updated_at, (valid_from, updated_at, change_id))) AS updated_at,
       arg_max_null(country, (valid_from, updated_at, change_id)) AS country,
       arg_max_null(platform, (valid_from, updated_at, change_id)) AS platform,
       arg_max_null(device, (valid_from, updated_at, change_id)) AS device,
       arg_max_null(coin_balance, (valid_from, updated_at, change_id)) AS coin_balance,
       arg_max_null(player_level, (valid_from, updated_at, change_id)) AS player_level
FROM player_accounts GROUP BY player_id""",
    "players_latest_launch": DECODED_EVENTS + """
SELECT user_id, max(time) AS last_launch,
       arg_max_null(country, (time, msg_offset)) AS country, arg_max_null(platform, (time, msg_offset)) AS platform
FROM events WHERE event_type = 'init' AND time IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id""",
    "attribute_country": ATTRIBUTION.replace("{source}", "events") + """
SELECT msg_offset, event_type, player_id, time, country FROM attributed""",
    "attribute_country_stream": DECODED_EVENTS + """
SELECT e.msg_offset, e.event_type, CASE WHEN e.event_type = 'match' THEN e.user_a ELSE e.user_id END AS player_id, e.time,
       coalesce(any_value(e.country), arg_max(l.country, (l.time, l.country))) AS country
FROM events e LEFT JOIN events l
  ON e.country IS NULL AND l.event_type = 'init' AND l.country IS NOT NULL AND l.time <= e.time AND l.msg_offset < e.msg_offset
 AND l.user_id = CASE WHEN e.event_type = 'match' THEN e.user_a ELSE e.user_id END
WHERE e.event_type IN ('in-app-purchase', 'match') AND e.time IS NOT NULL GROUP BY ALL""",
    "unattributed_events": ATTRIBUTION.replace("{source}", "events") + """
SELECT event_type, count(*) AS events, count(*) FILTER (WHERE NOT has_launch) AS events_without_init
FROM attributed GROUP BY event_type""",
    "revenue_by_country_attributed": ATTRIBUTION.replace("{source}", "forwarded") + """
, named AS (
    SELECT a.* REPLACE (coalesce(n.name, a.country) AS country)
    FROM attributed a LEFT JOIN country_names n ON a.country = n.code
)""" + _windowed_purchases(60, True, "named"),
    "matches_by_country_attributed": ATTRIBUTION.replace("{source}", "forwarded") + """
SELECT make_timestamp((a.time - a.time % 60) * 1000000) AS window_start,
       make_timestamp((a.time - a.time % 60 + 60) * 1000000) AS window_end,
       coalesce(n.name, a.country) AS country, count(*) AS total_matches
FROM attributed a LEFT JOIN country_names n ON a.country = n.code
WHERE a.event_type = 'match' GROUP BY ALL""",
    "attribute_country_from_accounts": DECODED_EVENTS + """
, targets AS (
    SELECT msg_offset, event_type, CASE WHEN event_type = 'in-app-purchase' THEN user_id ELSE user_a END AS player_id,
           time, country AS own_country
    FROM events WHERE event_type IN ('in-app-purchase', 'match') AND time IS NOT NULL
)
SELECT t.msg_offset, t.event_type, t.player_id, t.time,
    CASE WHEN t.own_country IS NOT NULL THEN t.own_country
         ELSE (SELECT a.country FROM player_accounts a
               WHERE a.player_id = t.player_id AND epoch_us(a.valid_from) <= t.time * 1000000
               ORDER BY a.valid_from DESC, a.updated_at DESC, a.change_id DESC LIMIT 1) END AS country
FROM targets t""",
}

# Whole jobs whose stored result the same statements describe: the batch job
# and the streams over a log that arrives in one piece.
REFERENCE_SQL.update({
    "daily_users_report": ORDERED_DAILY_REPORT,
    "daily_users_stream": DAILY_DISTINCT_USERS,
    "land_raw_log": "SELECT msg_offset, log_partition, timezone('UTC', broker_ts) AS broker_ts, value FROM raw_events",
    "scan_topic_resumable": """
SELECT msg_offset, log_partition, timezone('UTC', broker_ts) AS broker_ts, value FROM raw_events WHERE false""",
    "purchases_per_minute_stream": REFERENCE_SQL["purchases_per_minute"],
    "revenue_by_country_stream": REFERENCE_SQL["revenue_by_country"],
    "matches_by_country_stream": REFERENCE_SQL["matches_by_country"],
    "distinct_users_per_minute_stream_exact": REFERENCE_SQL["distinct_users_per_minute_exact"],
})

REFERENCE_SQL.update({
    "revenue_by_product_per_day": DECODED_EVENTS + """
SELECT make_timestamp((time - time % 86400) * 1000000) AS window_start,
       make_timestamp((time - time % 86400 + 86400) * 1000000) AS window_end, product_id,
       count(*) AS purchases, TRY_CAST(sum(amount) AS DECIMAL(18, 2)) AS revenue
FROM forwarded WHERE event_type = 'in-app-purchase' AND time IS NOT NULL GROUP BY ALL""",
    "daily_active_players_all_roles": DECODED_EVENTS + """
, ids AS (
    SELECT event_date, user_id AS player_id FROM forwarded WHERE time IS NOT NULL
    UNION ALL SELECT event_date, user_a FROM forwarded WHERE time IS NOT NULL AND event_type = 'match'
    UNION ALL SELECT event_date, user_b FROM forwarded WHERE time IS NOT NULL AND event_type = 'match'
)
SELECT event_date, count(DISTINCT player_id) AS distinct_players FROM ids GROUP BY ALL""",
})

REFERENCE_SQL.update({
    "match_outcomes_per_tier": DECODED_EVENTS + """
, matches AS (
    SELECT f.*, CASE WHEN json_type(doc, '$.winner') = 'VARCHAR' THEN doc->>'$.winner'
                     WHEN json_type(doc, '$.winner') IN ('BIGINT', 'UBIGINT') THEN CAST(CAST(doc->>'$.winner' AS BIGINT) AS VARCHAR)
                END AS winner,
           CASE WHEN json_type(doc, '$."game-tier"') IN ('BIGINT', 'UBIGINT') THEN CAST(doc->>'$."game-tier"' AS BIGINT) END AS game_tier,
           CASE WHEN json_type(doc, '$.duration') IN ('BIGINT', 'UBIGINT') THEN CAST(doc->>'$.duration' AS BIGINT) END AS duration
    FROM forwarded f WHERE event_type = 'match' AND time IS NOT NULL
)
SELECT event_date, game_tier, count(*) AS matches,
       count(*) FILTER (WHERE user_a = user_b) AS self_matches,
       count(*) FILTER (WHERE winner IS NULL) AS matches_without_winner,
       avg(duration) AS mean_duration, max(duration) AS max_duration
FROM matches GROUP BY ALL""",
    "repeated_payloads_per_minute": """
WITH marked AS (
    SELECT msg_offset, epoch_us(broker_ts) AS broker_us,
           (epoch_us(broker_ts), log_partition, msg_offset)
             > min((epoch_us(broker_ts), log_partition, msg_offset)) OVER (PARTITION BY value) AS repeat
    FROM raw_events WHERE value IS NOT NULL
)
SELECT make_timestamp(broker_us - broker_us % 60000000) AS window_start,
       make_timestamp(broker_us - broker_us % 60000000 + 60000000) AS window_end,
       count(*) AS messages, count(*) FILTER (WHERE repeat) AS repeated_messages
FROM marked GROUP BY ALL""",
})

MATCH_FIELDS = DECODED_EVENTS + f"""
, matches AS (
    SELECT f.*, {_f(_ID, 'winner')} AS winner, {_f(_INT, 'game-tier')} AS game_tier, {_f(_INT, 'duration')} AS duration
    FROM forwarded f WHERE event_type = 'match' AND time IS NOT NULL
)"""

# One row per event and player that it names.
ACTIVITIES = MATCH_FIELDS + """
, named AS (
    SELECT msg_offset, user_id AS player_id FROM forwarded
    UNION SELECT msg_offset, user_a FROM matches
    UNION SELECT msg_offset, user_b FROM matches
), activities AS (
    SELECT n.player_id, f.time, f.event_type, f.amount, m.winner
    FROM named n JOIN forwarded f USING (msg_offset) LEFT JOIN matches m USING (msg_offset)
    WHERE n.player_id IS NOT NULL AND f.time IS NOT NULL
)"""

REFERENCE_SQL.update({
    "player_sessions": ACTIVITIES + """
, gaps AS (
    SELECT *, coalesce(time - lag(time) OVER (PARTITION BY player_id ORDER BY time) > 1800, true) AS starts
    FROM activities
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY player_id ORDER BY time) AS session FROM gaps
)
SELECT player_id, make_timestamp(min(time) * 1000000) AS session_start, make_timestamp(max(time) * 1000000) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE event_type = 'match') AS matches,
       count(*) FILTER (WHERE event_type = 'in-app-purchase') AS purchases
FROM numbered GROUP BY player_id, session""",
    "player_lifetime_totals": ACTIVITIES + """
SELECT player_id, make_timestamp(min(time) * 1000000) AS first_seen, make_timestamp(max(time) * 1000000) AS last_seen,
       count(*) FILTER (WHERE event_type = 'init') AS launches,
       count(*) FILTER (WHERE event_type = 'in-app-purchase') AS purchases,
       count(*) FILTER (WHERE event_type = 'match') AS matches, count(*) FILTER (WHERE winner = player_id) AS wins,
       TRY_CAST(sum(amount) FILTER (WHERE event_type = 'in-app-purchase') AS DECIMAL(18, 2)) AS revenue
FROM activities GROUP BY player_id""",
    "player_level_progress": MATCH_FIELDS + f"""
, reports AS (
    SELECT user_a AS player_id, event_date, (time, msg_offset, 0) AS place,
           {_f(_INT, 'user-a-postmatch-info"."level-after-match')} AS level,
           {_f(_INT, 'user-a-postmatch-info"."coin-balance-after-match')} AS coins
    FROM matches WHERE user_a IS NOT NULL AND json_type(doc, '$."user-a-postmatch-info"') = 'OBJECT'
    UNION ALL
    SELECT user_b, event_date, (time, msg_offset, 1),
           {_f(_INT, 'user-b-postmatch-info"."level-after-match')},
           {_f(_INT, 'user-b-postmatch-info"."coin-balance-after-match')}
    FROM matches WHERE user_b IS NOT NULL AND json_type(doc, '$."user-b-postmatch-info"') = 'OBJECT'
)
SELECT player_id, event_date, arg_min_null(level, place), arg_max_null(level, place),
       arg_min_null(coins, place), arg_max_null(coins, place)
FROM reports GROUP BY ALL""",
    "launch_cohort_report": DECODED_EVENTS + """
, used AS (
    SELECT * FROM forwarded WHERE time IS NOT NULL AND user_id IS NOT NULL AND event_type IN ('init', 'in-app-purchase')
), players AS (
    SELECT user_id, min(event_date) AS cohort_date FROM used WHERE event_type = 'init' GROUP BY user_id
), sizes AS (
    SELECT cohort_date, count(*) AS cohort_players FROM players GROUP BY cohort_date
)
SELECT cohort_date, (event_date - cohort_date)::INT AS day_number, cohort_players,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'init') AS retained_players,
       TRY_CAST(sum(amount) FILTER (WHERE event_type = 'in-app-purchase') AS DECIMAL(18, 2)) AS revenue
FROM used JOIN players USING (user_id) JOIN sizes USING (cohort_date) WHERE event_date >= cohort_date GROUP BY ALL""",
    "weekly_tier_leaderboard": MATCH_FIELDS + """
, wins AS (
    SELECT date_trunc('week', event_date)::DATE AS week_start, game_tier, winner AS player_id, count(*) AS wins
    FROM matches WHERE game_tier IS NOT NULL AND winner IS NOT NULL GROUP BY ALL
)
SELECT week_start, game_tier, rank() OVER (PARTITION BY week_start, game_tier ORDER BY wins DESC) AS place, player_id, wins
FROM wins QUALIFY place <= 10""",
    "peak_concurrent_matches": MATCH_FIELDS + """
, spans AS (
    SELECT time - duration AS begin, time AS finish, (time - 1) // 86400 AS day FROM matches WHERE duration > 0
), moments AS (
    SELECT DISTINCT d.day, greatest(s.begin, d.day * 86400) AS moment
    FROM (SELECT DISTINCT day FROM spans) d JOIN spans s ON s.begin < (d.day + 1) * 86400 AND s.finish > d.day * 86400
), running AS (
    SELECT m.day, m.moment, count(*) AS n FROM moments m JOIN spans s ON s.begin <= m.moment AND s.finish > m.moment GROUP BY ALL
)
SELECT make_timestamp(day * 86400000000)::DATE AS event_date, max(n) AS peak_matches,
       make_timestamp(arg_max(moment, (n, -moment)) * 1000000) AS peak_time
FROM running GROUP BY day""",
    "player_account_history": """
WITH versions AS (
    SELECT * FROM player_accounts
    QUALIFY row_number() OVER (PARTITION BY player_id, valid_from ORDER BY updated_at DESC, change_id DESC) = 1
)
SELECT player_id, timezone('UTC', valid_from) AS valid_from,
       timezone('UTC', lead(valid_from) OVER (PARTITION BY player_id ORDER BY valid_from)) AS valid_to,
       change_id, timezone('UTC', updated_at) AS updated_at, country, platform, device, coin_balance, player_level
FROM versions""",
})

REFERENCE_SQL.update({
    "purchase_funnel": MATCH_FIELDS + """
, launches AS (
    SELECT user_id AS player_id, min(time) AS launched, upper(arg_min_null(platform, (time, msg_offset))) AS platform
    FROM forwarded WHERE event_type = 'init' AND time IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id
), played AS (
    SELECT player_id, min(time) AS played
    FROM launches JOIN matches ON player_id IN (user_a, user_b) AND time >= launched GROUP BY player_id
), bought AS (
    SELECT player_id, min(time) AS bought FROM played JOIN forwarded ON player_id = user_id AND time >= played
    WHERE event_type = 'in-app-purchase' GROUP BY player_id
)
SELECT platform, count(*) AS players, count(played) AS matched_players, count(bought) AS buying_players,
       quantile_disc(bought - launched, 0.5) AS median_seconds_to_purchase
FROM launches LEFT JOIN played USING (player_id) LEFT JOIN bought USING (player_id) GROUP BY platform""",
    "overlapping_matches": MATCH_FIELDS + """
, played AS (
    SELECT min(msg_offset) AS id, any_value(user_a) AS user_a, any_value(user_b) AS user_b,
           any_value(time - duration) AS begin, any_value(time) AS finish
    FROM matches JOIN raw_events USING (msg_offset) WHERE duration > 0 GROUP BY value
), runs AS (
    SELECT user_a AS player_id, id, begin, finish FROM played WHERE user_a IS NOT NULL
    UNION SELECT user_b, id, begin, finish FROM played WHERE user_b IS NOT NULL
), compared AS (
    SELECT r.player_id, r.id, count(*) FILTER (WHERE o.id <> r.id) AS others,
           count(*) FILTER (WHERE o.begin <= r.begin) AS at_begin
    FROM runs r JOIN runs o ON o.player_id = r.player_id AND o.begin < r.finish AND o.finish > r.begin GROUP BY ALL
)
SELECT player_id, count(*) AS matches, count(*) FILTER (WHERE others > 0) AS overlapping_matches, max(at_begin) AS most_at_once
FROM compared GROUP BY player_id HAVING max(others) > 0""",
    "products_bought_together": DECODED_EVENTS + """
, bought AS (
    SELECT DISTINCT user_id, product_id FROM forwarded
    WHERE event_type = 'in-app-purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL
), buyers AS (
    SELECT product_id, count(*) AS n FROM bought GROUP BY product_id
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS buyers_both
    FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, buyers_both, a.n AS buyers_a, b.n AS buyers_b,
       buyers_both * (SELECT count(DISTINCT user_id) FROM bought)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN buyers a ON a.product_id = product_a JOIN buyers b ON b.product_id = product_b""",
})
