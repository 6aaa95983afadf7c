-- The main terms of each offer.
SELECT offer_id, base_salary_annual, relocation_and_visa, proposed_start_date
FROM ${stage_offers_with_quarantine}
