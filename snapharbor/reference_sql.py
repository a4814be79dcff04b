"""Reference SQL for checking the jobs: DuckDB statements over the stored tables registered as
views under their own names. Each states, independently of the Spark code, what its job must
return with default parameters. Jobs whose input is CSV or map-valued have no entry here and
are checked by tests instead.
"""

from __future__ import annotations


def _pid(c: str) -> str:
    """Text as bigint when it is ASCII digits fitting one."""
    return f"(CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS BIGINT) END)"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


_RANK = ("(CASE source WHEN 'by_date' THEN 1 WHEN 'by_date_1' THEN 2 WHEN 'date_slice' THEN 3 "
         "WHEN 'from_queries' THEN 4 END)")


def _lastseg(u: str) -> str:
    return f"(CASE WHEN {u} IS NOT NULL AND {u} <> '' THEN regexp_extract({u}, '[^/]*$') END)"


def _pad11dir(fn: str) -> str:
    return f"('store/' || array_to_string(string_split(lpad(split_part({fn}, '_', 1), 11, '0'), ''), '/'))"


def _fields(line: str = "line") -> str:
    return f"string_split(regexp_replace(regexp_replace({line}, '\\r$', ''), ' {{2,}}', '\t', 'g'), '\t')"


_OPEN = "(1,2,3,4,5,6,7,8)"
_HAS_URL = "(original_url IS NOT NULL AND original_url <> '')"
_LATEST_LEDGER = """
latest AS (SELECT photo_id, arg_max(struct_pack(status, downloader, started), entry_seq) AS w
           FROM download_log GROUP BY photo_id)"""
_FIRST_CAT = """
firstcat AS (SELECT photo_id, arg_min(original_url, id) AS original_url FROM catalog GROUP BY photo_id)"""

_LICENSE_URL = """CASE license WHEN 0 THEN '' WHEN 1 THEN 'https://creativecommons.org/licenses/by-nc-sa/2.0/'
            WHEN 2 THEN 'https://creativecommons.org/licenses/by-nc/2.0/'
            WHEN 3 THEN 'https://creativecommons.org/licenses/by-nc-nd/2.0/'
            WHEN 4 THEN 'https://creativecommons.org/licenses/by/2.0/'
            WHEN 5 THEN 'https://creativecommons.org/licenses/by-sa/2.0/'
            WHEN 6 THEN 'https://creativecommons.org/licenses/by-nd/2.0/'
            WHEN 7 THEN 'http://www.photos.example.com/commons/usage/'
            WHEN 8 THEN 'http://www.usa.gov/copyright.shtml' END"""
_LICENSE_PHRASE = """CASE license WHEN 0 THEN 'is All Rights Reserved'
            WHEN 1 THEN 'is licensed under a <a rel="license" href="https://creativecommons.org/licenses/by-nc-sa/2.0/">Creative Commons Attribution-NonCommercial-ShareAlike 2.0 Generic License</a>'
            WHEN 2 THEN 'is licensed under a <a rel="license" href="https://creativecommons.org/licenses/by-nc/2.0/">Creative Commons Attribution-NonCommercial 2.0 Generic License</a>'
            WHEN 3 THEN 'is licensed under a <a rel="license" href="https://creativecommons.org/licenses/by-nc-nd/2.0/">Creative Commons Attribution-NonCommercial-NoDerivatives 2.0 Generic License</a>'
            WHEN 4 THEN 'is licensed under a <a rel="license" href="https://creativecommons.org/licenses/by/2.0/">Creative Commons Attribution 2.0 Generic License</a>'
            WHEN 5 THEN 'is licensed under a <a rel="license" href="https://creativecommons.org/licenses/by-sa/2.0/">Creative Commons Attribution-ShareAlike 2.0 Generic License</a>'
            WHEN 6 THEN 'is licensed under a <a rel="license" href="https://creativecommons.org/licenses/by-nd/2.0/">Creative Commons Attribution-NoDerivatives 2.0 Generic License</a>'
            WHEN 7 THEN 'has <a rel="license" href="http://www.photos.example.com/commons/usage/">no known copyright restrictions</a>'
            WHEN 8 THEN 'is <a rel="license" href="http://www.usa.gov/copyright.shtml">a United States Government Work</a>'
          END"""

QUERIES: dict[str, str] = {
    "id_range_batch": "SELECT id, photo_id, original_url, (id - 1) // 200 AS batch_id FROM catalog WHERE id >= 1",
    "original_url_repair": """
        SELECT id, photo_id, original_url, r AS repaired_url, r <> original_url AS repaired FROM (
          SELECT *, CASE WHEN suffix(original_url, '.jpg') AND NOT suffix(original_url, '_o.jpg')
                    THEN left(original_url, length(original_url) - 4) || '_o.jpg' ELSE original_url END AS r
          FROM catalog)""",
    "storage_layout": f"""
        SELECT id, photo_id, d AS dir, fn AS filename, d || '/' || fn AS filepath FROM (
          SELECT id, photo_id, fn, CASE WHEN fn IS NOT NULL THEN {_pad11dir('fn')} END AS d
          FROM (SELECT *, {_lastseg('original_url')} AS fn FROM catalog))""",
    "license_enrich": f"""
        SELECT id, photo_id, license, {_LICENSE_URL} AS license_url, {_LICENSE_PHRASE} AS license_phrase
        FROM catalog""",
    "pending_downloads": """
        SELECT * FROM catalog c WHERE NOT EXISTS (SELECT 1 FROM download_log d WHERE d.photo_id = c.photo_id)""",
    "download_plan": f"""
        WITH todo AS (
          SELECT * FROM catalog c WHERE license IN {_OPEN} AND {_HAS_URL} AND NOT contains(original_url, 'video')
            AND NOT EXISTS (SELECT 1 FROM download_log d WHERE d.photo_id = c.photo_id)),
        firsts AS (SELECT * FROM todo QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY id) = 1)
        SELECT id, photo_id, license, original_url, d AS dir, fn AS filename, d || '/' || fn AS filepath FROM (
          SELECT *, {_pad11dir('fn')} AS d FROM (SELECT *, {_lastseg('original_url')} AS fn FROM firsts))""",
    "drop_videos": """
        SELECT id, photo_id, original_url, title FROM catalog WHERE NOT coalesce(contains(original_url, 'video'), false)""",
    "catalog_scan": "SELECT id, photo_id, original_url FROM catalog",
    "offset_page": """
        SELECT * FROM (SELECT row_number() OVER (ORDER BY id) - 1 AS position, id, photo_id, original_url FROM catalog)
        WHERE position >= 0 AND position < 10000""",
    "download_ledger_apply": f"""
        WITH {_LATEST_LEDGER.strip()}, {_FIRST_CAT.strip()},
        attempts AS (SELECT photo_id, count(DISTINCT CASE WHEN status = -1 THEN entry_seq END) AS attempts
                     FROM download_log GROUP BY photo_id)
        SELECT l.photo_id, w.status, w.downloader, w.started, a.attempts,
          CASE WHEN w.status = 0 AND f.photo_id IS NOT NULL AND f.original_url <> ''
               THEN {_pad11dir(_lastseg('f.original_url'))} || '/' || {_lastseg('f.original_url')} END AS filepath
        FROM latest l JOIN attempts a USING (photo_id) LEFT JOIN firstcat f USING (photo_id)""",
    "resume_downloads": f"""
        WITH {_LATEST_LEDGER.strip()}, {_FIRST_CAT.strip()}
        SELECT l.photo_id, w.downloader, w.started, f.original_url
        FROM latest l LEFT JOIN firstcat f USING (photo_id) WHERE w.status = -1""",
    "download_status_summary": f"""
        WITH {_LATEST_LEDGER.strip()}
        SELECT w.downloader AS downloader, w.status AS status, count(DISTINCT photo_id) AS photos,
               max(w.started) AS last_started FROM latest GROUP BY ALL""",
    "daily_download_counts": """
        SELECT CAST(started AT TIME ZONE 'UTC' AS DATE) AS day, downloader,
          count(*) FILTER (WHERE status = -1) AS started, count(*) FILTER (WHERE status = 0) AS done,
          count(*) FILTER (WHERE status = 1) AS download_errors, count(*) FILTER (WHERE status = 2) AS write_errors
        FROM (SELECT DISTINCT * FROM download_log) GROUP BY ALL""",
    "next_batch": """
        WITH o AS (SELECT arg_max(ids_offset, id) AS o FROM batch_offsets)
        SELECT id, photo_id, license, original_url, owner, owner_name, title, accessed, o.o + 200 AS next_offset
        FROM catalog, o WHERE id >= o.o AND id < o.o + 200""",
    "unify_sources": f"""
        SELECT {_pid(_trim('photo_id'))} AS photo_id, license, original_url, owner, owner_name, title, source,
               {_RANK} AS source_rank FROM harvest_photos""",
    "license_filter": f"SELECT * FROM harvest_photos WHERE license IN {_OPEN}",
    "catalog_unify": f"""
        WITH v AS (SELECT * REPLACE ({_pid(_trim('photo_id'))} AS photo_id), {_RANK} AS source_rank
                   FROM harvest_photos WHERE {_pid(_trim('photo_id'))} IS NOT NULL),
        w AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY source_rank, arrival_seq) = 1)
        SELECT row_number() OVER (ORDER BY source_rank, arrival_seq) AS id, photo_id, license, original_url, owner,
               owner_name, title, accessed, source, source_rank, arrival_seq FROM w""",
    "dense_ids": f"""
        SELECT row_number() OVER (ORDER BY {_RANK}, arrival_seq) AS id, * FROM harvest_photos""",
    "insert_ignore": f"""
        WITH v AS (SELECT * REPLACE ({_pid(_trim('photo_id'))} AS photo_id), {_RANK} AS r
                   FROM harvest_photos WHERE {_pid(_trim('photo_id'))} IS NOT NULL)
        SELECT photo_id, license, original_url, owner, owner_name, title, accessed, source, arrival_seq FROM v
        WHERE photo_id NOT IN (SELECT photo_id FROM catalog)
        QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY r, arrival_seq) = 1""",
    "duplicate_report": f"""
        WITH v AS (SELECT * REPLACE ({_pid(_trim('photo_id'))} AS photo_id), {_RANK} AS r
                   FROM harvest_photos WHERE {_pid(_trim('photo_id'))} IS NOT NULL),
        n AS (SELECT *, row_number() OVER (PARTITION BY photo_id ORDER BY r, arrival_seq) AS rn,
                     photo_id IN (SELECT photo_id FROM catalog) AS known FROM v)
        SELECT photo_id, license, original_url, owner, owner_name, title, accessed, source, arrival_seq,
               CASE WHEN known THEN 'in_target' ELSE 'repeat' END AS reason
        FROM n WHERE known OR rn > 1""",
    "harvest_coverage_report": f"""
        WITH h AS (SELECT *, {_pid(_trim('photo_id'))} AS pid FROM harvest_photos),
        p AS (SELECT source, pid, bool_or(license IN {_OPEN} AND {_HAS_URL}) AS usable,
                     pid IN (SELECT photo_id FROM catalog) AS known
              FROM h WHERE pid IS NOT NULL GROUP BY source, pid)
        SELECT source, (SELECT count(*) FROM h h2 WHERE h2.source = s.source) AS rows,
               (SELECT count(*) FROM h h2 WHERE h2.source = s.source AND pid IS NULL) AS bad_ids,
               coalesce((SELECT count(*) FROM p WHERE p.source = s.source), 0) AS photos,
               coalesce((SELECT count(*) FROM p WHERE p.source = s.source AND usable), 0) AS usable,
               coalesce((SELECT count(*) FROM p WHERE p.source = s.source AND NOT known), 0) AS new_photos
        FROM (SELECT DISTINCT source FROM h) s""",
    "dump_reconcile": f"""
        WITH l AS (SELECT file_name, line_no, {_fields()} AS f FROM dump_lines),
        v AS (SELECT file_name, line_no,
                CASE WHEN {_pid('f[1]')} IS NOT NULL AND (starts_with(f[15], 'http://') OR starts_with(f[15], 'https://'))
                     THEN {_pid('f[1]')} END AS photo_id, f[15] AS u FROM l),
        r AS (SELECT *, row_number() OVER (PARTITION BY photo_id ORDER BY file_name, line_no) AS rn FROM v)
        SELECT file_name, line_no,
          CASE WHEN photo_id IS NULL THEN 'reject'
               WHEN photo_id IN (SELECT photo_id FROM catalog) OR rn > 1 THEN 'duplicate' ELSE 'new' END AS status,
          photo_id, CASE WHEN photo_id IS NOT NULL THEN u END AS original_url FROM r""",
    "unify_dedup": f"""
        WITH h AS (SELECT {_pid(_trim('photo_id'))} AS photo_id, license, original_url, owner, owner_name, title,
                          source, {_RANK} AS source_rank, arrival_seq AS s, NULL::VARCHAR AS f, NULL::BIGINT AS l
                   FROM harvest_photos),
        d AS (SELECT {_pid('f[1]')} AS photo_id, NULL::INT AS license, f[15] AS original_url, NULL::VARCHAR AS owner,
                     NULL::VARCHAR AS owner_name, NULL::VARCHAR AS title, 'dump' AS source, 5 AS source_rank,
                     NULL::BIGINT AS s, file_name AS f, line_no AS l
              FROM (SELECT *, {_fields()} AS f FROM dump_lines) WHERE len(f) >= 15)
        SELECT photo_id, license, original_url, owner, owner_name, title, source, source_rank
        FROM (SELECT * FROM h UNION ALL SELECT * FROM d) WHERE photo_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY source_rank, s, f, l) = 1""",
    "slice_assign": f"""
        SELECT file_name, line_no, photo_id, uploaded,
          CASE WHEN uploaded >= 1398683777 AND uploaded < 1455408377 THEN (uploaded - 1398683777) // 600 + 1 END
            AS time_slice_id
        FROM (SELECT file_name, line_no, {_pid('f[1]')} AS photo_id, {_pid('f[5]')} AS uploaded
              FROM (SELECT *, {_fields()} AS f FROM dump_lines))
        WHERE photo_id IS NOT NULL AND uploaded IS NOT NULL""",
    "page_expand": """
        SELECT task_id, kind, CAST(unnest(range(greatest(page_current, 1), page_total + 1)) AS INT) AS page
        FROM search_tasks WHERE greatest(page_current, 1) <= page_total""",
    "unfinished_tasks": """
        SELECT task_id, kind, worker, page_total, page_current, state,
               state IN ('fresh', 'claimed', 'partial', 'last_page') AS resumable FROM (
          SELECT *, CASE WHEN worker IS NULL THEN 'fresh' WHEN page_total = 0 THEN 'claimed'
            WHEN page_current < page_total THEN 'partial' WHEN page_current = page_total THEN 'last_page'
            WHEN page_current = page_total + 1 THEN 'done' ELSE 'abandoned' END AS state FROM search_tasks)""",
    "query_log_filter": """
        SELECT line_no, line FROM phrase_log
        WHERE NOT contains(line, 'http') AND NOT contains(line, '}') AND NOT regexp_full_match(line, '\\s*')
          AND NOT list_contains(string_split(',`''~^<>.?/_=|\\:;-', ''), left(line, 1))""",
    "singleton_queries": """
        SELECT line, min(line_no) AS line_no FROM phrase_log
        WHERE NOT contains(line, 'http') AND NOT contains(line, '}') AND NOT regexp_full_match(line, '\\s*')
          AND NOT list_contains(string_split(',`''~^<>.?/_=|\\:;-', ''), left(line, 1))
        GROUP BY line HAVING count(*) = 1""",
    "query_task_load": f"""
        WITH c AS (SELECT line_no, left({_trim('line')}, 255) AS query FROM phrase_log),
        f AS (SELECT * FROM c WHERE query <> '' QUALIFY row_number() OVER (PARTITION BY lower(query) ORDER BY line_no) = 1)
        SELECT row_number() OVER (ORDER BY line_no) AS query_id, query, line_no FROM f""",
    "query_shuffle": """
        SELECT line_no, line, row_number() OVER (ORDER BY md5(line), line_no) AS position FROM phrase_log""",
    "search_plan_build": f"""
        WITH k AS (SELECT line, min(line_no) AS line_no FROM phrase_log
          WHERE NOT contains(line, 'http') AND NOT contains(line, '}}') AND NOT regexp_full_match(line, '\\s*')
            AND NOT list_contains(string_split(',`''~^<>.?/_=|\\:;-', ''), left(line, 1))
          GROUP BY line HAVING count(*) = 1),
        c AS (SELECT md5(line) AS h, line_no, left({_trim('line')}, 255) AS query FROM k),
        f AS (SELECT * FROM c WHERE query <> '' QUALIFY row_number() OVER (PARTITION BY lower(query) ORDER BY h, line_no) = 1)
        SELECT row_number() OVER (ORDER BY h, line_no) AS query_id, query FROM f""",
    "top_owners": f"""
        SELECT owner, photos, CAST(row_number() OVER (ORDER BY photos DESC, owner) AS INT) AS rank FROM (
          SELECT owner, count(DISTINCT photo_id) AS photos FROM catalog WHERE license IN {_OPEN} AND {_HAS_URL}
          GROUP BY owner) ORDER BY photos DESC, owner LIMIT 20""",
    "store_audit": f"""
        WITH r AS (SELECT id, photo_id, CASE WHEN suffix(original_url, '.jpg') AND NOT suffix(original_url, '_o.jpg')
                    THEN left(original_url, length(original_url) - 4) || '_o.jpg' ELSE original_url END AS u
                   FROM catalog WHERE original_url <> ''),
        p AS (SELECT id, photo_id, {_pad11dir(_lastseg('u'))} || '/' || {_lastseg('u')} AS filepath FROM r)
        SELECT id, photo_id, p.filepath, s.path IS NOT NULL AS listed, coalesce(s.path IS NOT NULL AND s.size > 0, false)
               AS present FROM p LEFT JOIN store_listing s ON s.path = p.filepath""",
}


def _int(t: str) -> str:
    """A JSON leaf's text as int when it is ASCII digits fitting one."""
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]+') THEN TRY_CAST({t} AS INT) END)"


def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _shq(x: str) -> str:
    """Shell single quoting of a SQL text expression."""
    return f"({_lit(chr(39))} || replace({x}, {_lit(chr(39))}, {_lit(chr(39) + chr(92) + chr(39) + chr(39))}) || {_lit(chr(39))})"


def _esc(x: str) -> str:
    return f"replace(replace(replace(replace({x}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '\"', '&quot;')"


# One row per photo element of answered-or-not pages with status 200 and a photos.photo array.
_ELEMENTS = """
p AS (SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN json_extract(body, '$.photos.photo') END AS arr
      FROM search_pages),
e AS (SELECT p.* EXCLUDE (arr), unnest(json_extract(arr, '$[*]')) AS el,
             generate_subscripts(json_extract(arr, '$[*]'), 1) - 1 AS position
      FROM p WHERE json_type(arr) = 'ARRAY')"""

_QUALIFYING = f"""{_ELEMENTS.strip()},
qe AS (SELECT fetched_at, response_id, task_id, page, position,
              {_pid("json_extract_string(el, '$.id')")} AS photo_id,
              {_int("json_extract_string(el, '$.license')")} AS license,
              json_extract_string(el, '$.url_o') AS original_url, json_extract_string(el, '$.owner') AS owner,
              json_extract_string(el, '$.ownername') AS owner_name, json_extract_string(el, '$.title') AS title
       FROM e WHERE json_extract_string(body, '$.stat') = 'ok'),
q AS (SELECT * FROM qe WHERE photo_id IS NOT NULL AND original_url IS NOT NULL AND original_url <> ''
      AND license IN {_OPEN})"""

_ANSWERED = f"""
a AS (SELECT task_id, page, fetched_at, response_id, {_int("json_extract_string(body, '$.photos.pages')")} AS pages
      FROM search_pages WHERE status = 200 AND json_valid(body) AND json_extract_string(body, '$.stat') = 'ok'),
lat AS (SELECT task_id, pages AS lp FROM a
        QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY fetched_at DESC, response_id DESC) = 1),
d AS (SELECT DISTINCT task_id, page FROM a WHERE page >= 1),
r AS (SELECT task_id, max(CASE WHEN page = rn THEN page ELSE 0 END) AS run
      FROM (SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY page) AS rn FROM d) GROUP BY task_id),
prog AS (SELECT t.*, lat.task_id IS NOT NULL AS answered, coalesce(lat.lp, t.page_total) AS n, coalesce(r.run, 0) AS run
         FROM search_tasks t LEFT JOIN lat USING (task_id) LEFT JOIN r USING (task_id))"""

_ERROR_RE = (r"^\w+ +(\w{3}) +(\d{1,2}) +(\d{1,2}):(\d{2}):(\d{2}) +(PST|PDT|UTC) +(\d{4}) - "
             r"(\S+): EXIT DUE TO ERROR:(.*)$")

_JOURNAL = """
j AS (SELECT host, line_no, string_split_regex(regexp_replace(line, '\\s+$', ''), '\\s+') AS f
      FROM client_logs WHERE log = 'journal' AND starts_with(line, 'U ')),
jl AS (SELECT host, line_no, url_decode(replace(f[2], '+', '%2B')) AS file, CAST(f[3] AS BIGINT) AS mtime,
              f[4] AS item, url_decode(replace(f[5], '+', '%2B')) AS filename
       FROM j WHERE len(f) = 5 AND regexp_full_match(f[3], '-?[0-9]+'))"""

_TOKENS = "list_distinct(list_filter(regexp_split_to_array(lower({x}), '[^\\p{{L}}\\p{{Nd}}]+'), lambda t: t <> ''))"

QUERIES.update({
    "harvest_load": f"""
        WITH {_QUALIFYING.strip()}
        SELECT photo_id, license, original_url, owner, owner_name, title, response_id, task_id, page FROM q
        WHERE photo_id NOT IN (SELECT photo_id FROM catalog)
        QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY fetched_at, response_id, position) = 1""",
    "download_queue_feed": f"""
        WITH {_QUALIFYING.strip()},
        f AS (SELECT * FROM q QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY fetched_at, response_id,
                                                                  position) = 1),
        h AS (SELECT DISTINCT {_pid(_trim('photo_id'))} AS pid FROM harvest_photos),
        g AS (SELECT f.*, photo_id NOT IN (SELECT pid FROM h WHERE pid IS NOT NULL) AS to_store,
                     photo_id NOT IN (SELECT photo_id FROM catalog) AS to_queue FROM f)
        SELECT photo_id, original_url, to_store, to_queue,
               CASE WHEN to_queue THEN (SELECT max(id) FROM catalog)
                    + row_number() OVER (PARTITION BY to_queue ORDER BY fetched_at, response_id, position) END
                 AS queue_id
        FROM g""",
    "task_progress_update": f"""
        WITH {_ANSWERED.strip()}
        SELECT task_id, CAST(n AS INT) AS page_total, CAST(greatest(page_current, run + 1) AS INT) AS page_current,
               page_current >= page_total + 2 AS abandoned FROM prog""",
    "harvest_resume": f"""
        WITH {_ANSWERED.strip()},
        live AS (SELECT * FROM prog WHERE page_current < page_total + 2),
        ranged AS (SELECT task_id, kind, unnest(range(greatest(page_current, 1), n + 1)) AS page FROM live
                   WHERE NOT (NOT answered AND page_total = 0) AND greatest(page_current, 1) <= n)
        SELECT task_id, kind, 1 AS page FROM live WHERE NOT answered AND page_total = 0
        UNION ALL
        SELECT task_id, kind, CAST(page AS INT) FROM ranged r
        WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.task_id = r.task_id AND d.page = r.page)""",
    "search_yield_by_kind": f"""
        WITH u AS (SELECT * FROM search_pages WHERE status = 200 AND json_valid(body)
                     AND json_extract_string(body, '$.stat') = 'ok'
                   QUALIFY row_number() OVER (PARTITION BY task_id, page ORDER BY fetched_at DESC, response_id DESC) = 1),
        uk AS (SELECT u.*, t.kind FROM u JOIN search_tasks t USING (task_id)),
        e AS (SELECT kind, unnest(json_extract(json_extract(body, '$.photos.photo'), '$[*]')) AS el FROM uk
              WHERE json_type(json_extract(body, '$.photos.photo')) = 'ARRAY'),
        ev AS (SELECT kind, json_extract_string(el, '$.url_o') AS url, {_pid("json_extract_string(el, '$.id')")} AS pid,
                      {_int("json_extract_string(el, '$.license')")} AS lic FROM e),
        ec AS (SELECT kind, count(*) AS elements, count(*) FILTER (WHERE url IS NOT NULL AND url <> '') AS with_url,
                      count(DISTINCT CASE WHEN url IS NOT NULL AND url <> '' AND lic IN {_OPEN} THEN pid END) AS qualifying
               FROM ev GROUP BY kind),
        pc AS (SELECT kind, count(DISTINCT task_id) AS answered, count(*) AS pages FROM uk GROUP BY kind),
        tc AS (SELECT kind, count(*) AS tasks FROM search_tasks GROUP BY kind)
        SELECT kind, tasks, coalesce(answered, 0) AS answered, coalesce(pages, 0) AS pages,
               coalesce(elements, 0) AS elements, coalesce(with_url, 0) AS with_url, coalesce(qualifying, 0) AS qualifying
        FROM tc LEFT JOIN pc USING (kind) LEFT JOIN ec USING (kind)""",
    "query_match": f"""
        WITH q AS (SELECT task_id, {_TOKENS.format(x='query')} AS qt FROM search_tasks WHERE kind = 'query'),
        c AS (SELECT photo_id, {_TOKENS.format(x='title')} AS tt FROM catalog WHERE title IS NOT NULL)
        SELECT DISTINCT task_id, photo_id FROM q, c WHERE len(qt) > 0 AND list_has_all(tt, qt)""",
    "failure_summary": f"""
        WITH m AS (SELECT regexp_extract(line, {_lit(_ERROR_RE)},
                            ['mon', 'd', 'hh', 'mi', 'ss', 'z', 'y', 'host', 'rest']) AS s
                   FROM client_logs WHERE log = 'error' AND regexp_matches(line, {_lit(_ERROR_RE)})),
        t AS (SELECT s.host AS host, trim(regexp_replace(trim(s.rest, ' '), '^- ', ''), ' ') AS stage,
                     make_timestamptz(CAST(s.y AS BIGINT),
                       list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], s.mon),
                       CAST(s.d AS BIGINT), CAST(s.hh AS BIGINT), CAST(s.mi AS BIGINT), CAST(s.ss AS DOUBLE), 'UTC')
                     + CASE s.z WHEN 'PST' THEN INTERVAL 8 HOUR WHEN 'PDT' THEN INTERVAL 7 HOUR ELSE INTERVAL 0 HOUR END
                       AS ts
              FROM m)
        SELECT host, stage, count(*) AS failures, min(ts) AS first_at, max(ts) AS last_at FROM t GROUP BY ALL""",
    "journal_latest": f"""
        WITH {_JOURNAL.strip()}
        SELECT host, file, line_no, mtime, item, filename FROM jl
        QUALIFY row_number() OVER (PARTITION BY host, file ORDER BY line_no DESC) = 1""",
    "attribution_render": f"""
        SELECT id, photo_id, CASE WHEN ({_LICENSE_PHRASE}) IS NOT NULL THEN
          '<span xmlns:dct="http://purl.org/dc/terms/" href="http://purl.org/dc/dcmitype/StillImage" property="dct:title" rel="dct:type">'
          || {_esc("coalesce(title, '')")} || '</span> by <a xmlns:cc="http://creativecommons.org/ns#" href="'
          || 'https://www.photos.example.com/photos/' || owner || '/' || CAST(photo_id AS VARCHAR)
          || '" property="cc:attributionName" rel="cc:attributionURL">' || {_esc("coalesce(owner_name, '')")}
          || '</a> ' || ({_LICENSE_PHRASE}) || '.' END AS description
        FROM catalog""",
    "archive_manifest_build": f"""
        SELECT (id - 1) // 200 AS batch_id, id, 'opensnaps-' || CAST(photo_id AS VARCHAR) AS item,
          'images/' || coalesce({_lastseg('original_url')}, '') AS file, 'image' AS mediatype, 'opensnaps' AS collection,
          coalesce(title, '') AS title, coalesce(owner_name, '') AS creator, '' AS language,
          CASE WHEN ({_LICENSE_PHRASE}) IS NOT NULL THEN
            '<span xmlns:dct="http://purl.org/dc/terms/" href="http://purl.org/dc/dcmitype/StillImage" property="dct:title" rel="dct:type">'
            || coalesce(title, '') || '</span> by <a xmlns:cc="http://creativecommons.org/ns#" href="'
            || 'https://www.photos.example.com/photos/' || owner || '/' || CAST(photo_id AS VARCHAR)
            || '" property="cc:attributionName" rel="cc:attributionURL">' || coalesce(owner_name, '')
            || '</a> ' || ({_LICENSE_PHRASE}) || '.' END AS description,
          'Open Snaps Mirror' AS contributor, strftime(accessed AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS date,
          {_LICENSE_URL} AS licenseurl, original_url AS url
        FROM catalog WHERE id >= 1""",
    "fetch_plan_export": f"""
        WITH pg AS (SELECT * FROM catalog ORDER BY id LIMIT 10000 OFFSET 0),
        d AS (SELECT id, photo_id, original_url, 'store/' || array_to_string(string_split(
                lpad(CAST(photo_id AS VARCHAR), CAST(greatest(10, length(CAST(photo_id AS VARCHAR))) AS INT), '0'), ''), '/') AS path
              FROM pg)
        SELECT id, photo_id, 1 AS line_no, 'mkdir -p ' || {_shq('path')} AS command FROM d
        UNION ALL
        SELECT id, photo_id, 2, 'wget ' || {_shq('original_url')} || ' -O '
               || {_shq("path || '/' || coalesce(" + _lastseg('original_url') + ", '')")} FROM d""",
    "schema_conform": f"""
        SELECT {_pid(_trim('photo_id'))} AS photo_id, license, original_url, owner, owner_name, title, accessed, source,
               arrival_seq,
               list_filter([CASE WHEN {_pid(_trim('photo_id'))} IS NULL THEN 'photo_id_not_integer' END,
                 CASE WHEN license IS NULL THEN 'null_license' END,
                 CASE WHEN original_url IS NULL THEN 'null_original_url' END,
                 CASE WHEN owner IS NULL THEN 'null_owner' END,
                 CASE WHEN owner_name IS NULL THEN 'null_owner_name' END,
                 CASE WHEN title IS NULL THEN 'null_title' END,
                 CASE WHEN length(original_url) > 255 THEN 'too_long_original_url' END,
                 CASE WHEN length(owner) > 14 THEN 'too_long_owner' END,
                 CASE WHEN length(owner_name) > 255 THEN 'too_long_owner_name' END,
                 CASE WHEN length(title) > 255 THEN 'too_long_title' END], lambda x: x IS NOT NULL) AS reasons
        FROM harvest_photos""",
})

QUERIES.update({
    "store_orphans": f"""
        WITH r AS (SELECT CASE WHEN suffix(original_url, '.jpg') AND NOT suffix(original_url, '_o.jpg')
                    THEN left(original_url, length(original_url) - 4) || '_o.jpg' ELSE original_url END AS u
                   FROM catalog WHERE original_url <> ''),
        e AS (SELECT DISTINCT {_pad11dir(_lastseg('u'))} || '/' || {_lastseg('u')} AS path FROM r)
        SELECT path, size, mtime FROM store_listing WHERE starts_with(path, 'store/') AND path NOT IN (SELECT path FROM e)""",
    "license_mix": f"""
        WITH {_LATEST_LEDGER.strip()},
        p AS (SELECT license, photo_id, bool_or(license IN {_OPEN} AND {_HAS_URL} AND NOT contains(original_url, 'video'))
                     AS u FROM catalog GROUP BY license, photo_id)
        SELECT license, count(*) AS photos, sum(CAST(u AS BIGINT)) AS downloadable,
               count(*) FILTER (WHERE l.w.status = 0) AS downloaded,
               count(*) FILTER (WHERE u AND l.photo_id IS NULL) AS pending
        FROM p LEFT JOIN latest l USING (photo_id) GROUP BY license""",
})

QUERIES.update({
    "stream_slice_progress": f"""
        WITH l AS (SELECT {_pid('f[1]')} AS photo_id, {_pid('f[5]')} AS uploaded
                   FROM (SELECT {_fields()} AS f FROM dump_lines)),
        s AS (SELECT (uploaded - 1398683777) // 600 + 1 AS time_slice_id, photo_id FROM l
              WHERE photo_id IS NOT NULL AND uploaded IS NOT NULL AND uploaded >= 1398683777 AND uploaded < 1455408377)
        SELECT time_slice_id, 1398683777 + (time_slice_id - 1) * 600 AS start_date,
               count(DISTINCT photo_id) AS photos, CAST(ceil(count(DISTINCT photo_id) / 500.0) AS BIGINT) AS pages
        FROM s GROUP BY time_slice_id""",
})

QUERIES.update({
})

_DUMP_ATTRIBUTION = f"""
    SELECT {_pid('f[1]')} AS photo_id,
           CASE u WHEN '' THEN 0 WHEN 'creativecommons.org/licenses/by-nc-sa/2.0/' THEN 1
                  WHEN 'creativecommons.org/licenses/by-nc/2.0/' THEN 2 WHEN 'creativecommons.org/licenses/by-nc-nd/2.0/' THEN 3
                  WHEN 'creativecommons.org/licenses/by/2.0/' THEN 4 WHEN 'creativecommons.org/licenses/by-sa/2.0/' THEN 5
                  WHEN 'creativecommons.org/licenses/by-nd/2.0/' THEN 6 WHEN 'www.usa.gov/copyright.shtml' THEN 8
                  ELSE CASE WHEN suffix(u, '/commons/usage/') THEN 7 END END AS license,
           f[15] AS original_url, f[2] AS owner, url_decode(replace(f[3], '+', ' ')) AS owner_name,
           url_decode(replace(f[7], '+', ' ')) AS title
    FROM (SELECT *, regexp_replace(f[17], '^https?://', '') AS u FROM (SELECT *, {_fields()} AS f FROM dump_lines))
    WHERE len(f) = 23 AND {_pid('f[1]')} IS NOT NULL AND f[2] <> '' AND f[15] <> ''
    QUALIFY row_number() OVER (PARTITION BY {_pid('f[1]')} ORDER BY file_name, line_no) = 1"""
_HARVEST_ID = _pid(r"regexp_replace(photo_id, '^\s+|\s+$', '', 'g')")
_FIRST_KNOWN = ", ".join(f"arg_min({c}, o) FILTER ({c} <> '') AS {c}" for c in ("original_url", "owner", "owner_name", "title"))

QUERIES.update({
    "full_catalog_build": f"""
        WITH r AS (SELECT {_HARVEST_ID} AS photo_id, license, original_url, owner, owner_name, title, source,
                          (10 * {_RANK})::HUGEINT * 1000000000000000000 + arrival_seq AS o, {_RANK} AS k FROM harvest_photos
                   WHERE {_RANK} IS NOT NULL AND {_HARVEST_ID} IS NOT NULL
                   UNION ALL BY NAME
                   SELECT *, 'dump' AS source, 50::HUGEINT * 1000000000000000000 AS o, 5 AS k FROM ({_DUMP_ATTRIBUTION}))
        SELECT photo_id, arg_min(license, o) FILTER (license IS NOT NULL) AS license, {_FIRST_KNOWN},
               list_transform(list_sort(list(DISTINCT struct_pack(k, source))), lambda s: s.source) AS sources
        FROM r GROUP BY photo_id""",
    "license_conflicts": f"""
        WITH c AS (SELECT photo_id, license FROM catalog UNION SELECT {_HARVEST_ID}, license FROM harvest_photos
                   UNION SELECT photo_id, license FROM ({_DUMP_ATTRIBUTION}))
        SELECT photo_id, list(license ORDER BY license) AS licenses, bool_and(license BETWEEN 1 AND 8) AS all_open
        FROM c WHERE photo_id IS NOT NULL AND license IS NOT NULL GROUP BY photo_id HAVING count(*) > 1""",
    "catalog_with_filepaths": f"""
        SELECT c.*, l.filepath FROM catalog c LEFT JOIN ({QUERIES["download_ledger_apply"]}) l USING (photo_id)""",
    "photo_progress": f"""
        WITH {_LATEST_LEDGER.strip()},
        stored AS (SELECT DISTINCT photo_id FROM ({QUERIES["store_audit"]}) WHERE present),
        r AS (SELECT * FROM remote_items QUALIFY row_number() OVER (PARTITION BY item ORDER BY fetched_at DESC) = 1),
        archived AS (SELECT DISTINCT split_part(n, '_', 1) AS p FROM
                     (SELECT unnest(json_extract_string(body, '$.files[*].name')) AS n FROM r
                      WHERE status = 200 AND json_valid(body)) WHERE contains(n, '_')),
        p AS (SELECT photo_id, bool_or(coalesce(license BETWEEN 1 AND 8 AND original_url <> ''
                                                AND NOT contains(original_url, 'video'), false)) AS wanted
              FROM catalog GROUP BY photo_id)
        SELECT photo_id, w.status AS status,
          CASE WHEN CAST(photo_id AS VARCHAR) IN (SELECT p FROM archived) THEN 'archived'
               WHEN photo_id IN (SELECT photo_id FROM stored) THEN 'stored' WHEN w.status = 0 THEN 'lost'
               WHEN w.status IN (1, 2) THEN 'failed' WHEN w.status = -1 THEN 'started'
               WHEN NOT wanted THEN 'excluded' ELSE 'pending' END AS stage
        FROM p LEFT JOIN latest USING (photo_id)""",
})
