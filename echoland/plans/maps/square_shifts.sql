SELECT list({dx: place // 3 - 1, dy: place % 3 - 1}) FROM range(9) AS square(place)
