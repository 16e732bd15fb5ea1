-- Major role of each sub-role group.
SELECT * FROM (VALUES ('Por', 'P'), ('Dc', 'D'), ('B', 'D'), ('Dd', 'D'), ('Ds', 'D'), ('E', 'C'), ('M', 'C'),
                      ('C', 'C'), ('W', 'C'), ('T', 'C'), ('Pc', 'A'), ('A', 'A')) t(grp, major)
