-- needs: rfm_segments
SELECT rfm_segment, count(*)::BIGINT AS users, avg(recency_score)::DOUBLE AS avg_recency_score,
       avg(frequency_score)::DOUBLE AS avg_frequency_score, avg(monetary_score)::DOUBLE AS avg_monetary_score,
       avg(rfm_score)::DOUBLE AS avg_rfm_score
FROM rfm_segments GROUP BY rfm_segment
