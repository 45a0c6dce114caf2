SELECT DATE '2019-10-20' + step::INTEGER AS day
FROM range(124) steps(step)
