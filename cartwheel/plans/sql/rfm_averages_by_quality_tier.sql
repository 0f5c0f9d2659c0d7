-- needs: sessionize, session_labels, rfm_segments
WITH s AS (SELECT s.user_id, l.quality_tier FROM sessionize s JOIN session_labels l USING (session_id)),
t AS (SELECT quality_tier, count(*) AS sessions FROM s GROUP BY quality_tier),
u AS (SELECT DISTINCT quality_tier, user_id FROM s WHERE user_id IS NOT NULL),
a AS (
  SELECT u.quality_tier, count(*) AS users, count(r.rfm_score) AS scored_users,
         avg(r.recency_score)::DOUBLE AS avg_recency_score, avg(r.frequency_score)::DOUBLE AS avg_frequency_score,
         avg(r.monetary_score)::DOUBLE AS avg_monetary_score, avg(r.rfm_score)::DOUBLE AS avg_rfm_score
  FROM u LEFT JOIN rfm_segments r ON u.user_id = r.user_id GROUP BY u.quality_tier
)
SELECT t.quality_tier, t.sessions::BIGINT AS sessions, coalesce(a.users, 0)::BIGINT AS users,
       coalesce(a.scored_users, 0)::BIGINT AS scored_users, a.avg_recency_score, a.avg_frequency_score,
       a.avg_monetary_score, a.avg_rfm_score
FROM t LEFT JOIN a USING (quality_tier)
