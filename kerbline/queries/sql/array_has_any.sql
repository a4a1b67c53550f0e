-- uses: join_holidays
SELECT
    *,
    list_has_any(types, ['Public', 'Bank']) IS TRUE AS high_impact_holiday,
    list_has_any(types, ['School', 'Authorities']) IS TRUE AS partial_impact_holiday,
    list_has_any(types, ['Optional', 'Observance']) IS TRUE AS low_impact_holiday
FROM join_holidays
