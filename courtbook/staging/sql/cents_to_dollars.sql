-- Order totals in dollars, rounded to whole cents with halves away from zero.
SELECT o_orderkey AS order_key,
       CASE WHEN isfinite(o_totalprice) AND abs(round(o_totalprice)) < 1e16
            THEN (round(o_totalprice)::BIGINT::DECIMAL(20, 0) * 0.01)::DECIMAL(16, 2) END AS dollars
FROM orders
