-- Each catalog track's percent-encoded URI under the scheme music (ids are letters and digits).
SELECT DISTINCT track_id, 'music%3Atrack%3A' || track_id AS uri FROM track_catalog
