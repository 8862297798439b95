-- uses: portfolio_kpis, top_grow_sectors, top_tighten_sectors, top_loss_states
SELECT printf('$%.1fM', total_portfolio_amount / 1e6) AS portfolio_size,
    format('{:,}', total_loans) AS total_loans,
    printf('%.2f%%', default_rate_pct) AS default_rate,
    printf('$%.2fM', total_expected_loss / 1e6) AS expected_loss,
    printf('%.2f%%', expected_loss_ratio_pct) AS expected_loss_ratio,
    printf('$%.1fK', avg_loan_amount / 1e3) AS avg_loan_size,
    coalesce((
        SELECT string_agg(coalesce(industry_name, naics_sector), ', ' ORDER BY position)
        FROM top_grow_sectors
    ), 'Healthcare, Professional Services') AS grow_sectors,
    coalesce((
        SELECT string_agg(coalesce(industry_name, naics_sector), ', ' ORDER BY position)
        FROM top_tighten_sectors
    ), 'Accommodation & Food Services, Retail Trade') AS tighten_sectors,
    coalesce((SELECT string_agg(state, ', ' ORDER BY position) FROM top_loss_states), '')
        AS loss_states
FROM portfolio_kpis
