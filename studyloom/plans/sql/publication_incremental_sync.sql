SELECT * FROM publications
QUALIFY row_number() OVER (
    PARTITION BY pub_id, report_id
    ORDER BY updated_at DESC, citations DESC, published_on DESC, title DESC, authors DESC, journal DESC
) = 1
