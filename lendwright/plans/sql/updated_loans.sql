-- The book after all usable updates, with the update that each loan holds.
-- uses: usable_updates
SELECT * RENAME (update_id AS last_update_id)
FROM (SELECT * FROM loan_book UNION ALL BY NAME SELECT * FROM usable_updates)
QUALIFY row_number() OVER (
    PARTITION BY loan_id ORDER BY as_of_date DESC NULLS LAST, update_id DESC
) = 1
