-- Missing and unparseable counts per ledger column.
WITH cells AS (
  SELECT unnest([
    {'column_name': 'principal', 'v': principal},
    {'column_name': 'rate_pct', 'v': rate_pct},
    {'column_name': 'term', 'v': term},
    {'column_name': 'days_late', 'v': days_late},
    {'column_name': 'total_due', 'v': total_due},
    {'column_name': 'outstanding', 'v': outstanding},
    {'column_name': 'company_debt', 'v': company_debt},
    {'column_name': 'declared_revenue', 'v': declared_revenue},
    {'column_name': 'prior_score', 'v': prior_score},
    {'column_name': 'segment', 'v': segment},
    {'column_name': 'state_code', 'v': state_code},
    {'column_name': 'company_age_years', 'v': company_age_years},
    {'column_name': 'contract_date', 'v': contract_date}
  ], recursive := true) FROM loan_ledger
),
blank AS (SELECT count(*) AS blank_lines FROM ({blank_rows}))
SELECT column_name, (SELECT count(*) FROM loan_ledger) AS rows,
       count(*) FILTER (WHERE {missing_v}) AS missing,
       count(*) FILTER (WHERE column_name IN ('principal', 'rate_pct', 'term', 'days_late', 'total_due', 'outstanding',
                                              'company_debt', 'declared_revenue', 'prior_score')
                        AND NOT {missing_v} AND ({number_v}) IS NULL) AS unparseable,
       any_value(blank_lines) AS blank_lines
FROM cells, blank GROUP BY column_name
