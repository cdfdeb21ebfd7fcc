SELECT * EXCLUDE (requested_at) FROM timed_hits
