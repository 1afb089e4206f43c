-- Search-log documents: every logged search, its columns unchanged, w_id as id.
SELECT CAST(w_id AS VARCHAR) AS doc_id, w_id AS id, keywords, uid, create_time, ip,
       fromid, guestid, status, source_type, source_host, source_referrer
FROM search_log
