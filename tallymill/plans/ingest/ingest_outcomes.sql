-- Uses: judged_submissions
SELECT seq, outcome,
    CASE outcome WHEN 'accepted' THEN 202 WHEN 'duplicate' THEN 200 ELSE 400 END AS status,
    accepted_seq
FROM judged_submissions
