-- Lots of one market segment, summed by everything that describes them.
--
-- {lots} is the lot table. The lists are written as named parameters, one for
-- each value, in place of {areas}, {centres}, {categories} and {est_blf}; with
-- the seasons and the two ranges of sale numbers they are plain comparisons
-- that a Parquet scan can use. A lot counts only if its financial year starts
-- with its season.
WITH segment AS (
    SELECT *, IF(sale_no BETWEEN 1 AND 13, sale_no + 52, sale_no) AS sale_seq
    FROM {lots}
    WHERE area IN ({areas}) AND centre IN ({centres})
      AND category IN ({categories}) AND est_blf IN ({est_blf})
      AND season IN (:cur_season, :prev_season)
      AND (sale_no BETWEEN :raw_lo_1 AND :raw_hi_1 OR sale_no BETWEEN :raw_lo_2 AND :raw_hi_2)
      AND left(fin_year, 4) = lpad(CAST(season AS STRING), 4, '0')
)
SELECT season AS fyear, centre, season, fin_year, sale_seq, garden, grade, buyer, buyer_group, broker_code,
       seller_group, category, sub_category, tea_type, sub_tea_type, area, est_blf,
       SUM(total_weight) AS sold_qty, COALESCE(SUM(value), CAST(0 AS DECIMAL(28, 2))) AS total_value
FROM segment
GROUP BY ALL
