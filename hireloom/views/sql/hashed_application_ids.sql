-- Application ids and their hashes.
SELECT DISTINCT application_id, md5(application_id::VARCHAR) AS hashed_id FROM applicants_typed
