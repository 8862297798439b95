-- uses: scored_loans
WITH running AS (
    SELECT row_number() OVER from_top AS loans, count(*) OVER () AS n,
        sum(loan_amount) OVER from_top AS cumulative_amount,
        sum(expected_loss) OVER from_top AS cumulative_expected_loss,
        expected_loss AS smallest_expected_loss,
        cumulative_expected_loss * 100 / nullif(sum(expected_loss) OVER (), 0) AS loss_share_pct
    FROM scored_loans
    WINDOW from_top AS (ORDER BY expected_loss DESC, loan_id)
)
SELECT pct::INTEGER AS top_pct, running.* EXCLUDE (n)
FROM range(1, 101) shares(pct) JOIN running ON loans = (pct * n + 99) // 100
