-- uses: dated_songs
SELECT *, first_delivery >= DATE '2019-01-01' AS inserted FROM dated_songs
