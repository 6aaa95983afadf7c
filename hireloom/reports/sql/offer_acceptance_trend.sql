-- Offers and acceptances in every month from the first offer to the last.
WITH extended AS (
    SELECT date_trunc('month', least(date_verbal_offer_extend, date_written_offer_extend))::DATE
            AS offer_month,
        ifnull(date_verbal_offer_accept, date_written_offer_accept) AS accepted_on
    FROM ${application_milestones}
),
months AS (
    SELECT offer_month, count(e.offer_month) AS offers, count(accepted_on) AS accepted
    FROM (
        SELECT unnest(generate_series(min(offer_month), max(offer_month), INTERVAL 1 MONTH))::DATE
            AS offer_month
        FROM extended
    ) LEFT JOIN extended e USING (offer_month)
    GROUP BY offer_month
)
SELECT *, accepted / nullif(offers, 0) AS acceptance_rate,
    sum(accepted) OVER recent / nullif(sum(offers) OVER recent, 0) AS trailing_rate
FROM months
WINDOW recent AS (ORDER BY offer_month ROWS 2 PRECEDING)
