SELECT rep_id, name, unit, monthly_target, threshold_pct, monthly_threshold, quarterly_threshold, goal_threshold
FROM reps WHERE is_leader IS NULL
