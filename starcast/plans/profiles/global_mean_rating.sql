SELECT CASE WHEN sum(review_count) > 0 THEN sum(stars * review_count) / sum(review_count)
            ELSE 3.75 END::DOUBLE AS mu,
       coalesce(sum(review_count), 0)::BIGINT AS total_reviews,
       count(*) AS business_rows
FROM complete_businesses
