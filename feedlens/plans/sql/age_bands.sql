-- Author age band of each clean user row.
SELECT ind, date_joined,
       CASE WHEN age <= 25 THEN '18-24' WHEN age <= 35 THEN '25-35'
            WHEN age <= 50 THEN '35-50' WHEN age > 50 THEN '50+' END AS age
FROM clean_user
