WITH cells AS (
    SELECT IF(y_coord IS NULL, NULL, floor(x_coord / 250))::BIGINT AS cell_x,
        IF(x_coord IS NULL, NULL, floor(y_coord / 250))::BIGINT AS cell_y,
        count(*) AS businesses, sum(annual_compensation_ils) AS total_ils,
        max(annual_compensation_ils) AS max_ils
    FROM gold_business_annual
    GROUP BY ALL
)
SELECT *, (
    SELECT sum(near.total_ils)
    FROM cells AS near
    WHERE abs(near.cell_x - cell.cell_x) <= 1 AND abs(near.cell_y - cell.cell_y) <= 1
) AS neighbourhood_ils
FROM cells AS cell
