SELECT * FROM (VALUES
    ('sdn.csv', 'SDN', 'entities', 12),
    ('add.csv', 'SDN', 'addresses', 6),
    ('alt.csv', 'SDN', 'aliases', 5),
    ('sdn_comments.csv', 'SDN', 'comments', 2),
    ('cons_prim.csv', 'NSDN', 'entities', 12),
    ('cons_add.csv', 'NSDN', 'addresses', 6),
    ('cons_alt.csv', 'NSDN', 'aliases', 5),
    ('cons_comments.csv', 'NSDN', 'comments', 2)
) AS files (file_name, program_cat, feed, width)
