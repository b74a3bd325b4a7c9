-- with: _lifecycle
SELECT isbn, month, title, units, gross, net, launch_month, digital, class FROM lifecycle
