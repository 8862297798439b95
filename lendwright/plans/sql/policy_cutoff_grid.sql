-- uses: segment_actions
WITH segments AS (
    SELECT loans, amount, loss, rate FROM segment_actions WHERE live
), thresholds AS (
    SELECT unnest([80, 90, 95]) AS loss_percentile, count(*) > 10 AS many,
        unnest(quantile_cont(loss, [0.8, 0.9, 0.95])) AS threshold
    FROM segments
)
SELECT grow_below, tighten_above, loss_percentile,
    CASE WHEN rate > tighten_above OR loss >= if(many, threshold, 1e9) THEN 'Tighten'
        WHEN rate < grow_below THEN 'Grow' ELSE 'Maintain' END AS recommended_action,
    count(*) AS segments, sum(loans)::BIGINT AS total_loans, sum(amount) AS total_portfolio_amount,
    sum(loss) AS total_expected_loss
FROM segments, thresholds, unnest([4, 6, 8]) g(grow_below), unnest([10, 13, 16]) t(tighten_above)
GROUP BY ALL
