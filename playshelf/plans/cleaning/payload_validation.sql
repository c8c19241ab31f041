-- uses: checked_responses
SELECT response_id, appid, verdict FROM checked_responses
