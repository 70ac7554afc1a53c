"""Reference SQL (DuckDB dialect) for the raw-to-curated transformation.

These statements restate, in plain SQL over the raw tables registered as views
(``hotel_reviews``, ``monuments``, ``score_requests``), what the curation jobs
compute. Tests run them in DuckDB and compare with the Spark jobs. Other
reference statements wrap ``CURATED_REVIEWS_SQL`` in a ``curated`` CTE.
"""

# Typed columns of every raw row, before the damage filter.
TYPED_REVIEWS_SQL = r"""
SELECT
  review_id,
  Hotel_Name,
  Hotel_Address,
  CASE WHEN regexp_matches(Additional_Number_of_Scoring, '^\s*[+-]?[0-9]+\s*$')
       THEN TRY_CAST(trim(Additional_Number_of_Scoring) AS INTEGER) END AS Additional_Number_of_Scoring,
  CASE WHEN regexp_matches(Review_Date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
       THEN CAST(try_strptime(Review_Date, '%m/%d/%Y') AS DATE) END AS Review_Date,
  TRY_CAST(Average_Score AS DOUBLE) AS Average_Score,
  trim(Reviewer_Nationality) AS Reviewer_Nationality,
  Negative_Review,
  CASE WHEN regexp_matches(Review_Total_Negative_Word_Counts, '^\s*[+-]?[0-9]+\s*$')
       THEN TRY_CAST(trim(Review_Total_Negative_Word_Counts) AS INTEGER) END AS Review_Total_Negative_Word_Counts,
  CASE WHEN regexp_matches(Total_Number_of_Reviews, '^\s*[+-]?[0-9]+\s*$')
       THEN TRY_CAST(trim(Total_Number_of_Reviews) AS INTEGER) END AS Total_Number_of_Reviews,
  Positive_Review,
  CASE WHEN regexp_matches(Review_Total_Positive_Word_Counts, '^\s*[+-]?[0-9]+\s*$')
       THEN TRY_CAST(trim(Review_Total_Positive_Word_Counts) AS INTEGER) END AS Review_Total_Positive_Word_Counts,
  CASE WHEN regexp_matches(Total_Number_of_Reviews_Reviewer_Has_Given, '^\s*[+-]?[0-9]+\s*$')
       THEN TRY_CAST(trim(Total_Number_of_Reviews_Reviewer_Has_Given) AS INTEGER) END AS Total_Number_of_Reviews_Reviewer_Has_Given,
  TRY_CAST(Reviewer_Score AS DOUBLE) AS Reviewer_Score,
  CASE WHEN Tags IS NOT NULL THEN
    list_filter(list_transform(string_split(translate(Tags, '[]''', ''), ', '), lambda t: trim(t)), lambda t: t <> '')
  END AS Tags,
  TRY_CAST(NULLIF(regexp_extract(days_since_review, '([0-9]+)', 1), '') AS INTEGER) AS days_since_review,
  TRY_CAST(lat AS DOUBLE) AS lat,
  TRY_CAST(lng AS DOUBLE) AS lng,
  CASE WHEN regexp_matches(Hotel_Address, 'United\s+Kingdom$') THEN 'United Kingdom'
       ELSE NULLIF(regexp_extract(Hotel_Address, '\b([A-Z][a-z]+)$', 1), '') END AS Country_Hotel
FROM hotel_reviews
"""

CITY_OF_ADDRESS_SQL = r"""
CASE WHEN Hotel_Address IS NULL OR Country_Hotel IS NULL THEN NULL
     WHEN len(string_split(Hotel_Address, ' ')) - off >= 1
     THEN string_split(Hotel_Address, ' ')[len(string_split(Hotel_Address, ' ')) - off]
END
"""

CITY_OFFSET_SQL = r"""
CASE WHEN Country_Hotel = 'United Kingdom'
     THEN CASE WHEN list_contains(string_split(Hotel_Address, ' '), '6BD') THEN 6 ELSE 4 END
     ELSE 1 END
"""

# All raw rows with every curated column, plus the keep flag.
ALL_TYPED_REVIEWS_SQL = rf"""
SELECT
  review_id, Hotel_Name, Hotel_Address, Additional_Number_of_Scoring, Review_Date, Average_Score,
  Reviewer_Nationality, Negative_Review, Review_Total_Negative_Word_Counts, Total_Number_of_Reviews,
  Positive_Review, Review_Total_Positive_Word_Counts, Total_Number_of_Reviews_Reviewer_Has_Given,
  Reviewer_Score, Tags, days_since_review, lat, lng,
  CAST(year(Review_Date) AS INTEGER) AS Review_Year,
  CAST(month(Review_Date) AS INTEGER) AS Review_Month,
  Country_Hotel,
  {CITY_OF_ADDRESS_SQL} AS City_Hotel,
  (lat IS NOT NULL AND lng IS NOT NULL AND Reviewer_Nationality IS NOT NULL
   AND Reviewer_Nationality <> '') AS kept
FROM (SELECT *, {CITY_OFFSET_SQL} AS off FROM ({TYPED_REVIEWS_SQL}))
"""

CURATED_REVIEWS_SQL = rf"""
SELECT * EXCLUDE (kept) FROM ({ALL_TYPED_REVIEWS_SQL}) WHERE kept
"""

CURATED_CTE = f"WITH curated AS ({CURATED_REVIEWS_SQL})\n"

# Word occurrences of the curated rows, both halves joined by one space.
REVIEW_WORDS_SQL = CURATED_CTE + r"""
SELECT review_id, Review_Year, City_Hotel, word FROM (
  SELECT review_id, Review_Year, City_Hotel,
         unnest(regexp_split_to_array(lower(concat_ws(' ', Negative_Review, Positive_Review)), '\s+')) AS word
  FROM curated
  WHERE Negative_Review IS NOT NULL OR Positive_Review IS NOT NULL
) WHERE word <> ''
"""
