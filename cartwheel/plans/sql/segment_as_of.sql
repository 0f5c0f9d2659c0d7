SELECT user_id, rfm_segment, rfm_score, valid_from FROM rfm_history
WHERE valid_from <= TIMESTAMPTZ '2020-02-01 00:00:00+00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2020-02-01 00:00:00+00')
