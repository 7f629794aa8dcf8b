-- The seven placeholder texts of the post service.
SELECT * FROM (VALUES
    ('No description available Story format'),
    ('No description available'),
    ('Untitled'),
    ('No Title Data Available'),
    ('User Info Error'),
    ('N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e'),
    ('Image src error.')
) AS t(v)
