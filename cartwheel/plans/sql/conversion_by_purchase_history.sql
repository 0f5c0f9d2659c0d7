-- needs: sessionize, purchase_history_group
SELECT g.purchase_history_group, count(*)::BIGINT AS sessions,
       count(*) FILTER (WHERE s.purchase_count > 0)::DOUBLE / count(*)::DOUBLE AS conversion_rate,
       CAST(sum(CAST(s.total_revenue AS DECIMAL(18,2))) AS DOUBLE) / count(*)::DOUBLE AS revenue_per_session,
       count(DISTINCT s.user_id)::BIGINT AS users
FROM sessionize s JOIN purchase_history_group g USING (session_id)
GROUP BY g.purchase_history_group
