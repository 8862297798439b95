-- uses: application_decisions
SELECT o.model_version AS old_model_version, o.decision AS old_decision, n.decision AS new_decision,
    count(*) AS applications, sum(n.loan_amount) AS requested_amount,
    sum(o.expected_loss) AS old_expected_loss, sum(n.expected_loss) AS new_expected_loss
FROM application_decisions o JOIN application_decisions n USING (application_id)
WHERE n.live AND NOT o.live
GROUP BY ALL
