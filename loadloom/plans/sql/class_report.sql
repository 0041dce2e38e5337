-- uses: confusion_matrix
SELECT a.demand_level, ['Idle', 'Low', 'Medium', 'High'][a.demand_level + 1] AS level_name,
       a.level_hours AS support, sum(p.hours)::BIGINT AS predicted_hours, a.hours AS right_hours,
       coalesce(right_hours / nullif(predicted_hours, 0), 0) AS class_precision,
       coalesce(right_hours / nullif(support, 0), 0) AS class_recall,
       coalesce(2 * right_hours / nullif(support + predicted_hours, 0), 0) AS class_f1
FROM confusion_matrix a JOIN confusion_matrix p USING (predicted_level)
WHERE a.demand_level = predicted_level
GROUP BY a.demand_level, a.level_hours, a.hours
