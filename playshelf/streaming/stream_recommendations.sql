-- uses: recommend_by_name
SELECT request_id, rank, requested_at, status, appid, similarity_score
FROM recommend_by_name
JOIN rec_requests USING (request_id)
