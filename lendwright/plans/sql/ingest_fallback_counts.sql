-- uses: parsed_records
WITH cells AS (
    SELECT unnest([
        {name: 'borrname', text: borrname, usable: true},
        {name: 'program', text: program, usable: true},
        {name: 'grossapproval', text: grossapproval, usable: amount_parsed},
        {name: 'naicscode', text: naicscode, usable: naics_sector <> 'Unknown'},
        {name: 'borrstate', text: borrstate, usable: state <> 'Unknown'},
        {name: 'terminmonths', text: terminmonths, usable: term_parsed},
        {name: 'approvaldate', text: approvaldate, usable: approval_date IS NOT NULL},
        {name: 'loanstatus', text: loanstatus, usable: true}
    ], recursive := true)
    FROM parsed_records
    WHERE source = 'file'
)
SELECT column_name,
    count(name) - count(text) AS missing_values,
    count(text) FILTER (NOT usable) AS unusable_values,
    count(text) FILTER (usable) AS usable_values
FROM unnest([
    'borrname', 'program', 'grossapproval', 'naicscode', 'borrstate', 'terminmonths',
    'approvaldate', 'loanstatus'
]) loan_columns(column_name)
LEFT JOIN cells ON name = column_name
GROUP BY column_name
